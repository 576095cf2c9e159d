"""Table schemas, and the key and sort columns for market records.

Timestamps are exchange-local (TIMESTAMP_NTZ), so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADE = "T"
QUOTE = "Q"
BAD = "B"

# An exchange corrects a record by resending the same key with a later arrival_tm.
IDENTITY_COLUMNS = ("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb")
RECORD_KEY = ("rec_type", *IDENTITY_COLUMNS)

TRADE_VALUE_COLUMNS = ("trade_pr",)
QUOTE_VALUE_COLUMNS = ("bid_pr", "bid_size", "ask_pr", "ask_size")
VALUE_COLUMNS = (*TRADE_VALUE_COLUMNS, *QUOTE_VALUE_COLUMNS)
VALUE_COLUMNS_BY_TYPE = {TRADE: TRADE_VALUE_COLUMNS, QUOTE: QUOTE_VALUE_COLUMNS}

# Grouping key and sort order for a symbol and trade date across all exchanges.
SYMBOL_DAY_KEY = ("trade_dt", "symbol")
TAPE_ORDER = ("event_tm", "event_seq_nb", "exchange")

# Grouping key and sort order for a symbol and trade date on a single exchange.
VENUE_DAY_KEY = ("trade_dt", "symbol", "exchange")
VENUE_ORDER = ("event_tm", "event_seq_nb")

# Grouping key for all records from one exchange on one trade date.
FEED_DAY_KEY = ("trade_dt", "exchange")

COLUMN_TYPES = {
    "trade_dt": DateType(),
    "rec_type": StringType(),
    "symbol": StringType(),
    "exchange": StringType(),
    "event_tm": TimestampNTZType(),
    "event_seq_nb": LongType(),
    "arrival_tm": TimestampNTZType(),
    "trade_pr": DoubleType(),
    "bid_pr": DoubleType(),
    "bid_size": IntegerType(),
    "ask_pr": DoubleType(),
    "ask_size": IntegerType(),
    "partition": StringType(),
    "mov_avg_pr": DoubleType(),
    "last_trade_pr": DoubleType(),
    "last_mov_avg_pr": DoubleType(),
    "bid_pr_mv": DoubleType(),
    "ask_pr_mv": DoubleType(),
    "file_path": StringType(),
    "landing_dt": DateType(),
    "line": StringType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from the given standard columns, with every field nullable."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in columns])


HEADER_COLUMNS = (
    "trade_dt",
    "rec_type",
    "symbol",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "arrival_tm",
)

LINE_SCHEMA = build_schema("file_path", "landing_dt", "line")
EVENT_SCHEMA = build_schema(*HEADER_COLUMNS, *VALUE_COLUMNS, "partition")
RECORD_SCHEMA = build_schema(*HEADER_COLUMNS, *VALUE_COLUMNS)
TRADE_SCHEMA = build_schema(*HEADER_COLUMNS, *TRADE_VALUE_COLUMNS)
QUOTE_SCHEMA = build_schema(*HEADER_COLUMNS, *QUOTE_VALUE_COLUMNS)
ENRICHED_QUOTE_SCHEMA = build_schema(
    *SYMBOL_DAY_KEY,
    *TAPE_ORDER,
    *QUOTE_VALUE_COLUMNS,
    "last_trade_pr",
    "last_mov_avg_pr",
    "bid_pr_mv",
    "ask_pr_mv",
)
