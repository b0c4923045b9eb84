"""Key columns and schemas of the tables that the jobs read and write.

A *record* is a raw observation as ingested, before cleaning. A *quote* is the deduplicated rate
for a base currency, target currency and date. A *series* is all quotes for one base and target.
"""

BASE = "base_currency"
TARGET = "target_currency"
SERIES_KEY = (BASE, TARGET)
QUOTE_KEY = (*SERIES_KEY, "trade_date")
MONTH_KEY = ("year", "month")

RAW_RATES = (
    "quote_date STRING, base_currency STRING, target_currency STRING, exchange_rate DOUBLE, "
    "run_year INT, run_month INT, ingested_at TIMESTAMP_NTZ"
)
STORED_RATES = (
    "trade_date DATE, base_currency STRING, target_currency STRING, exchange_rate DOUBLE, "
    "ingested_at TIMESTAMP_NTZ"
)
RATE_PAYLOADS = (
    "payload_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
RAW_FILES = "file_path STRING, ingested_at TIMESTAMP_NTZ, file_text STRING"
CURRENCY_SEGMENTS = "currency_code STRING, segment_name STRING"

OBSERVATIONS = "base_currency STRING, target_currency STRING, trade_date DATE, exchange_rate DOUBLE"
PROCESSED = (
    "trade_date DATE, base_currency STRING, target_currency STRING, exchange_rate DOUBLE, "
    "daily_return DOUBLE, moving_avg_7d DOUBLE, moving_avg_30d DOUBLE, volatility_30d DOUBLE, "
    "day_of_week STRING, month_name STRING, quarter INT, year INT, month INT"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those above."""
    return [field.split()[0] for field in schema.split(",")]
