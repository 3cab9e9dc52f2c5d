"""DuckDB SQL fragments shared by the queries' SQL definitions.

The ``*_CTE`` constants are common table expressions, to be listed after ``WITH``. Each includes
the CTEs it depends on, unless noted otherwise.
"""

from barwright.schema import CSV_COLUMN_NAMES, PRICE_COLUMNS

INTEGER = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
BAR_KEY_HASH_EXPR = "md5(ticker || '|' || trade_date::VARCHAR)"
TRADED_THOUSANDS_EXPR = "sum(close_price * volume) / nullif(count(volume), 0) / 1000"


def parse_date(text: str) -> str:
    """Return SQL that parses ``text`` strictly as ``yyyy-MM-dd``, yielding null if invalid."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({text} AS DATE) END"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces a non-finite ``value`` with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def round_half_up(value: str, scale: int) -> str:
    """Return SQL that rounds a double half away from zero via its decimal string, matching Spark."""
    return f"coalesce(try_cast(({value})::VARCHAR AS DECIMAL(38, {scale}))::DOUBLE, {value})"


def mean_return(column: str = "daily_return") -> str:
    """Return a SQL aggregate for the exact mean of four-decimal returns, rounded half away from zero."""
    total = f"sum(round({column} * 10000)::HUGEINT)"
    count = f"count({column})"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 10000"


def direction_label(close: str, prev_close: str) -> str:
    """Return SQL that labels the move between two finite prices as UP, DOWN or UNCHANGED."""
    return (
        f"CASE WHEN {close} > {prev_close} THEN 'UP' WHEN {close} < {prev_close} THEN 'DOWN'"
        f" WHEN {close} = {prev_close} THEN 'UNCHANGED' END"
    )


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def preceding_mean(column: str, n: int, window: str = TICKER_DATE_WINDOW) -> str:
    """Return SQL for the mean of ``column`` over the preceding ``n`` rows, null if any is missing."""
    frame = f"OVER ({window} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {n} THEN avg({column}) {frame} END"


def price_model_cte(train_table: str, by: str = "") -> str:
    """Build the ``model`` CTE with each ticker's ``slope`` and ``ticker_offset``, fitted on ``train_table``.

    If ``by`` lists grouping columns, separated by commas, one model is fitted per group.
    """
    group_keys = f"{by}, ticker" if by else "ticker"
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""
moments AS (
    SELECT {group_keys}, avg(sma_10) AS mean_sma, avg(close_price) AS mean_close,
           regr_sxx(close_price, sma_10) AS xx, regr_sxy(close_price, sma_10) AS xy,
           max(sma_10) - min(sma_10) > 1e-12 * max(abs(sma_10)) AS varies
    FROM {train_table} GROUP BY {group_keys}
),
model AS (
    SELECT {group_keys},
           sum(xy) FILTER (varies) OVER ({partition_clause}) / sum(xx) FILTER (varies) OVER ({partition_clause}) AS slope,
           mean_close - slope * mean_sma AS ticker_offset
    FROM moments
)"""


LABEL_EXPR = direction_label("close_price", "nullif(prev_close, 0)")
_DAILY_RETURN_EXPR = round_half_up(
    finite_or_null("(close_price - open_price) / nullif(open_price, 0) * 100"), 4
)


def _clean_bars(table: str) -> str:
    price_exprs = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in PRICE_COLUMNS
    )
    return f"""(
    SELECT *, {_DAILY_RETURN_EXPR} AS daily_return
    FROM (SELECT * REPLACE ({parse_date("trade_date")} AS trade_date, {price_exprs}) FROM {table})
)"""


def deduplicate_bars(table: str, order_by: str) -> str:
    """Build a subquery that keeps the first row per non-null ticker and date, ranked by ``order_by``."""
    return f"""(
    SELECT * FROM {table} WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {order_by}) = 1
)"""


BARS_CTE = f"bars AS {_clean_bars('daily_bars')}"

SERIES_CTE = f"""{BARS_CTE},
series AS {deduplicate_bars("bars", "bar_id DESC")}"""

LABELLED_CTE = f"""{SERIES_CTE},
labelled AS (
    SELECT *, lag(close_price) OVER ({TICKER_DATE_WINDOW}) AS prev_close, {LABEL_EXPR} AS label FROM series
)"""

PRICE_EXAMPLES_CTE = f"""{SERIES_CTE},
examples AS (
    SELECT *, {BAR_KEY_HASH_EXPR} < 'c000' AS is_train, date_trunc('month', trade_date)::DATE AS month_start,
           lag(close_price) OVER ({TICKER_DATE_WINDOW}) AS prev_close,
           {preceding_mean("close_price", 10)} AS sma_10
    FROM series QUALIFY close_price IS NOT NULL AND sma_10 IS NOT NULL
)"""

DIRECTION_EXAMPLES_CTE = f"""{LABELLED_CTE},
examples AS (
    SELECT *, {BAR_KEY_HASH_EXPR} < 'b333' AS is_train FROM labelled
    WHERE label IS NOT NULL AND {" AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS)}
)"""

UPDATES_CTE = f"updates AS {_clean_bars('bar_updates')}"

FEED_SERIES_CTE = f"""{UPDATES_CTE},
feed_series AS {deduplicate_bars("updates", "sent_at DESC, update_id DESC")}"""

TICKS_CTE = f"""{UPDATES_CTE},
ticks AS (
    SELECT DISTINCT update_id, ticker, sent_at, close_price FROM updates
    WHERE ticker IS NOT NULL AND close_price IS NOT NULL AND trade_date = sent_at::DATE
)"""

# Must be listed after SERIES_CTE, or after any fragment that includes it.
FINAL_BARS_CTE = f"""{FEED_SERIES_CTE},
final_bars AS (
    SELECT * FROM feed_series
    UNION ALL BY NAME
    SELECT * FROM series ANTI JOIN feed_series USING (ticker, trade_date)
)"""

MEMBERS_CTE = "members AS (SELECT DISTINCT list_id, ticker FROM watchlists WHERE ticker IS NOT NULL)"

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'

FILE_LINES_CTE = rf"""
files AS (
    SELECT file_id, delivered_at, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body,
           string_split_regex(body, '\r?\n') AS all_lines
    FROM bar_files WHERE body <> ''
),
lines AS (
    SELECT *, [
        CASE WHEN regexp_full_match(f, '{_QUOTED_FIELD_PATTERN}') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, delivered_at, generate_subscripts(all_lines, 1)::BIGINT AS line_no,
               unnest(all_lines) AS line
        FROM files
    )
)"""


def _parse_number(text: str, pattern: str, sql_type: str) -> str:
    format_check = f"regexp_full_match({text}, ' *{pattern} *')"
    return f"CASE WHEN {format_check} THEN try_cast({text} AS {sql_type}) END"


_RAW_FIELD_EXPRS = [
    f"nullif(l.fields[list_position(h.names, '{header}')], '') AS {name}_text"
    for name, header in CSV_COLUMN_NAMES.items()
]
_TYPED_FIELD_EXPRS = {
    "trade_date": parse_date("trade_date_text"),
    **{
        name: finite_or_null(_parse_number(f"{name}_text", DECIMAL_PATTERN, "DOUBLE"))
        for name in PRICE_COLUMNS
    },
    "volume": _parse_number("volume_text", INTEGER, "BIGINT"),
}
_PARSE_ERROR_EXPRS = [
    f"({name}_text IS NOT NULL AND {name} IS NULL)::INT" for name in _TYPED_FIELD_EXPRS
]

FILE_BARS_CTE = f"""{FILE_LINES_CTE},
headers AS (SELECT file_id, [lower(f) FOR f IN fields] AS names FROM lines WHERE line_no = 1),
file_bars AS (
    SELECT file_id, delivered_at, line_no,
           {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_FIELD_EXPRS.items())},
           ticker_text AS ticker, {" + ".join(_PARSE_ERROR_EXPRS)} AS bad_fields, {_DAILY_RETURN_EXPR} AS daily_return
    FROM (
        SELECT file_id, delivered_at, line_no, {", ".join(_RAW_FIELD_EXPRS)}
        FROM lines l JOIN headers h USING (file_id) WHERE line_no > 1 AND line <> ''
    )
)"""
