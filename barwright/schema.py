"""Column names and table schemas.

A *bar* is one ticker's open, high, low, close and volume on one trading day.
"""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "trade_date")
BAR_COLUMNS = ("trade_date", *MEASURE_COLUMNS, "ticker")

# Maps each bar column to its header name in a CSV price file.
CSV_COLUMN_NAMES = {
    "trade_date": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
    "ticker": "ticker",
}

# Sort keys for the versions of a bar. The version with the highest key is the latest.
FEED_VERSION_COLUMNS = ("sent_at", "update_id")
FILE_VERSION_COLUMNS = ("delivered_at", "file_id", "line_no")

BAR_KEY_SCHEMA = "ticker string, trade_date date"
MEASURES_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"
FEED_VERSION_SCHEMA = "update_id bigint, sent_at timestamp_ntz"
UPDATED_BAR_SCHEMA = f"{BAR_KEY_SCHEMA}, {FEED_VERSION_SCHEMA}, {MEASURES_SCHEMA}"
_RAW_BAR_SCHEMA = f"trade_date string, {MEASURES_SCHEMA}, ticker string"

HISTORY_SCHEMA = f"bar_id bigint, {_RAW_BAR_SCHEMA}"
FEED_SCHEMA = f"{FEED_VERSION_SCHEMA}, received_at timestamp_ntz, {_RAW_BAR_SCHEMA}"
DELIVERIES_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string"
)
WATCHLISTS_SCHEMA = "list_id bigint, ticker string"
