"""Feature tables for the price model and the direction classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from barwright import sql_fragments as sql
from barwright.models import encoding
from barwright.models.direction import direction_examples
from barwright.models.splits import CLASSIFIER_SHARE, REGRESSION_SHARE, is_train
from barwright.operators.bars import daily_series, normalize_date
from barwright.operators.series import (
    current_sma,
    build_lag_table,
    get_latest_bars,
    with_prev_close,
    with_sma,
)
from barwright.schema import BAR_KEY, PRICE_COLUMNS
from barwright.sources.tables import read_history, read_series
from barwright.workspace import materialize


def _read_close_prices(spark: SparkSession, source: str) -> DataFrame:
    return read_series(spark, source).select(*BAR_KEY, "close_price")


def latest_bars(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten latest bars per ticker and the ten latest overall."""
    series = read_series(spark, source).select(*BAR_KEY, "close_price", "volume")
    per_ticker, overall = (
        get_latest_bars(series, scope=scope).withColumn("scope", lit(scope))
        for scope in ("ticker", "overall")
    )
    return per_ticker.union(overall).select(
        "scope", *BAR_KEY, "place", "close_price", "volume"
    )


LATEST_BARS_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT 'ticker' AS scope, ticker, trade_date,
       (row_number() OVER ({sql.TICKER_DATE_WINDOW} DESC))::INT AS place, close_price, volume
FROM series QUALIFY place <= 10
UNION ALL
SELECT 'overall', ticker, trade_date,
       (row_number() OVER (ORDER BY trade_date DESC, ticker))::INT AS place, close_price, volume
FROM series QUALIFY place <= 10
"""


def lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each close with its ten lagged closes and their moving average."""
    return build_lag_table(_read_close_prices(spark, source))


LAG_FEATURES_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT ticker, trade_date, close_price,
       {", ".join(f"lag(close_price, {k}) OVER ({sql.TICKER_DATE_WINDOW}) AS b_{k}" for k in range(1, 11))},
       ({" + ".join(f"b_{k}" for k in range(1, 11))}) / 10 AS sma_10
FROM series QUALIFY close_price IS NOT NULL AND sma_10 IS NOT NULL
"""


def current_moving_average(spark: SparkSession, source: str) -> DataFrame:
    """Average each ticker's close over its ten latest bars, as input to a next-day forecast."""
    return current_sma(_read_close_prices(spark, source))


CURRENT_MOVING_AVERAGE_SQL = f"""
WITH {sql.SERIES_CTE},
newest AS (SELECT * FROM series QUALIFY row_number() OVER ({sql.TICKER_DATE_WINDOW} DESC) <= 10)
SELECT ticker, max(trade_date) AS last_date, last(close_price ORDER BY trade_date) AS last_close,
       count(close_price)::INT AS closes_used, avg(close_price) AS current_sma
FROM newest GROUP BY ticker
"""


def direction_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each bar UP, DOWN or UNCHANGED versus the previous close, preserving NaN closes."""
    series = daily_series(normalize_date(read_history(spark, source)))
    return with_prev_close(series).select(
        *BAR_KEY, "close_price", "prev_close", "label"
    )


DIRECTION_LABELS_SQL = f"""
WITH dated AS (SELECT * REPLACE ({sql.parse_date("trade_date")} AS trade_date) FROM daily_bars)
SELECT ticker, trade_date, close_price, lag(close_price) OVER ({sql.TICKER_DATE_WINDOW}) AS prev_close,
       CASE WHEN isnan(close_price - prev_close) THEN 'UNCHANGED' ELSE {sql.LABEL_EXPR} END AS label
FROM {sql.deduplicate_bars("dated", "bar_id DESC")}
QUALIFY prev_close <> 0
"""


def ticker_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Index tickers by descending example count and return their one-hot encodings."""
    return encoding.ticker_encodings(with_sma(_read_close_prices(spark, source)))


TICKER_CODES_CTE = """
codes AS (
    SELECT ticker, count(*) AS examples,
           row_number() OVER (ORDER BY count(*) DESC, ticker) - 1 AS ticker_index,
           count(*) OVER () - 1 AS slots, nullif(ticker_index, slots) AS hot_slot
    FROM examples GROUP BY ticker
)"""

TICKER_ENCODING_SQL = (
    f"WITH {sql.PRICE_EXAMPLES_CTE}, {TICKER_CODES_CTE} SELECT * FROM codes"
)


def regression_design_table(spark: SparkSession, source: str) -> DataFrame:
    """Build the design matrix for regressing the close on the moving average and ticker.

    Each example has a label and a sparse feature vector.
    """
    return encoding.design_matrix(
        materialize(with_sma(_read_close_prices(spark, source)))
    )


REGRESSION_DESIGN_TABLE_SQL = f"""
WITH {sql.PRICE_EXAMPLES_CTE}, {TICKER_CODES_CTE}
SELECT ticker, trade_date, close_price AS label, (slots + 1)::INT AS feature_count,
       CASE WHEN hot_slot IS NULL THEN [0] ELSE [0, hot_slot::INT + 1] END AS feature_positions,
       CASE WHEN hot_slot IS NULL THEN [sma_10] ELSE [sma_10, 1] END AS feature_values
FROM examples JOIN codes USING (ticker)
"""


def classifier_input_table(spark: SparkSession, source: str) -> DataFrame:
    """Return each example's OHLC feature vector with its label, label index and decoded label."""
    examples = materialize(direction_examples(read_series(spark, source)))
    labels = encoding.label_order(examples)
    return (
        examples.select(*BAR_KEY, array(*PRICE_COLUMNS).alias("features"), "label")
        .withColumn("label_index", encoding.encode_label(col("label"), labels))
        .withColumn("decoded_label", encoding.decode_label(col("label_index"), labels))
    )


CLASSIFIER_INPUT_TABLE_SQL = f"""
WITH {sql.DIRECTION_EXAMPLES_CTE},
numbers AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index
    FROM examples GROUP BY label
)
SELECT ticker, trade_date, [{", ".join(PRICE_COLUMNS)}] AS features, label, label_index,
       label AS decoded_label
FROM examples JOIN numbers USING (label)
"""


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign deterministic train/test splits: 75/25 for regression, 70/30 for classification."""
    ratios = {"regression_set": REGRESSION_SHARE, "classifier_set": CLASSIFIER_SHARE}
    split_cols = {
        name: when(is_train(ratio), "train").otherwise("test")
        for name, ratio in ratios.items()
    }
    return read_series(spark, source).select(*BAR_KEY).withColumns(split_cols)


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT ticker, trade_date,
       if({sql.BAR_KEY_HASH_EXPR} < 'c000', 'train', 'test') AS regression_set,
       if({sql.BAR_KEY_HASH_EXPR} < 'b333', 'train', 'test') AS classifier_set
FROM series
"""
