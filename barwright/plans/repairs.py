"""Repairs for correctable errors in the history: unadjusted splits and misspelled tickers."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import repairs
from barwright.schema import BAR_KEY, PRICE_COLUMNS
from barwright.sources.tables import read_series

_SPLIT_RATIO_EXPRS = ", ".join(
    f"{ratio}::DOUBLE, 1 / {ratio}::DOUBLE" for ratio in repairs.SPLIT_RATIOS
)

_SPLITS_CTE = f"""{sql.SERIES_CTE},
priced AS (
    SELECT ticker, trade_date, open_price,
           CASE WHEN open_price > 0 THEN open_price ELSE close_price END AS first_price,
           CASE WHEN close_price > 0 THEN close_price ELSE open_price END AS last_price
    FROM series WHERE open_price > 0 OR close_price > 0
),
jumps AS (
    SELECT *, lag(last_price) OVER ({sql.TICKER_DATE_WINDOW}) AS prev_close,
           median(last_price) OVER earlier / median(last_price) OVER later AS level
    FROM priced
    WINDOW earlier AS ({sql.TICKER_DATE_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           later AS ({sql.TICKER_DATE_WINDOW} ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER earlier + count(*) OVER later = 6
),
splits AS (
    SELECT ticker, trade_date, prev_close, open_price, split_ratio
    FROM (SELECT *, unnest([{_SPLIT_RATIO_EXPRS}]) AS split_ratio FROM jumps)
    WHERE abs(prev_close / first_price / split_ratio - 1) < {repairs.GAP_TOLERANCE}
      AND abs(level / split_ratio - 1) < {repairs.LEVEL_TOLERANCE}
)"""


def stock_splits(spark: SparkSession, source: str) -> DataFrame:
    """Detect stock splits and reverse splits from prices, and return their dates and ratios."""
    bars_with_ratio = repairs.with_split_ratio(read_series(spark, source))
    splits = bars_with_ratio.filter("split_ratio IS NOT NULL")
    return splits.select(*BAR_KEY, "prev_close", "open_price", "split_ratio")


STOCK_SPLITS_SQL = f"WITH {_SPLITS_CTE} SELECT * FROM splits"


def split_adjusted_bars(spark: SparkSession, source: str) -> DataFrame:
    """Back-adjust prices and volumes so that splits do not distort averages and models."""
    return repairs.adjust_for_splits(read_series(spark, source))


SPLIT_ADJUSTED_BARS_SQL = f"""
WITH {_SPLITS_CTE},
factored AS (
    SELECT *, (
        SELECT coalesce(product(split_ratio), 1) FROM splits
        WHERE splits.ticker = series.ticker AND splits.trade_date > series.trade_date
    ) AS factor
    FROM series
)
SELECT ticker, trade_date, {", ".join(f"{name} / factor AS {name}" for name in PRICE_COLUMNS)},
       volume * factor AS volume, factor
FROM factored
"""


def ticker_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Find misspelled tickers in the history and count the missing days each would fill."""
    return repairs.find_ticker_aliases(read_series(spark, source))


TICKER_ALIASES_SQL = f"""
WITH {sql.SERIES_CTE},
strays AS (
    SELECT ticker AS alias, trade_date,
           upper(trim(translate(ticker, $q${repairs.MISTYPED}$q$, $q${repairs.PRINTABLE_ASCII}$q$), ' '))
               AS meant
    FROM series WHERE meant <> alias
)
SELECT alias, meant AS ticker, count(*) AS bars, count(*) FILTER (bar_id IS NULL) AS fills
FROM strays LEFT JOIN series ON ticker = meant AND series.trade_date = strays.trade_date
WHERE meant IN (SELECT ticker FROM series) GROUP BY alias, meant
"""
