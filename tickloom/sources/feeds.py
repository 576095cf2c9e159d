"""Parse lines of the CSV and JSON exchange feeds into typed events.

Each line produces exactly one event. A malformed line produces an event in partition B with all
other event columns null, so bad input cannot fail a job. All functions also support streaming.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import (
    BAD,
    EVENT_SCHEMA,
    HEADER_COLUMNS,
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    RECORD_SCHEMA,
    TRADE,
    TRADE_VALUE_COLUMNS,
    VALUE_COLUMNS_BY_TYPE,
)
from tickloom.sources import strict_json
from tickloom.sources.fields import parse_date, parse_integer, parse_price, parse_time

# The position of each column in a CSV line. Trades and quotes share the first seven.
CSV_POSITIONS = {
    "trade_dt": 0,
    "arrival_tm": 1,
    "rec_type": 2,
    "symbol": 3,
    "event_tm": 4,
    "event_seq_nb": 5,
    "exchange": 6,
    "trade_pr": 7,
    "bid_pr": 7,
    "bid_size": 8,
    "ask_pr": 9,
    "ask_size": 10,
}

# The JSON key for each column, in the order that exchanges usually send them.
JSON_KEYS = {
    "trade_dt": "trade_dt",
    "arrival_tm": "file_tm",
    "rec_type": "event_type",
    "symbol": "symbol",
    "event_tm": "event_tm",
    "event_seq_nb": "event_seq_nb",
    "exchange": "exchange",
    "trade_pr": "price",
    "bid_pr": "bid_pr",
    "bid_size": "bid_size",
    "ask_pr": "ask_pr",
    "ask_size": "ask_size",
}

# Regexes for a JSON number and a JSON string without escapes. Each captures the value's text.
JSON_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
_PLAIN_STRING_PATTERN = r'"([^"\\\x00-\x1f]*+)"'
_FAST_PATH_EXTRA_KEYS = 8

_NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "event_seq_nb": lambda text: parse_integer(text).cast("bigint"),
    "trade_pr": parse_price,
    "bid_pr": parse_price,
    "bid_size": parse_integer,
    "ask_pr": parse_price,
    "ask_size": parse_integer,
}
_PARSERS = {
    "trade_dt": parse_date,
    "arrival_tm": parse_time,
    "event_tm": parse_time,
    **_NUMBER_PARSERS,
}


def _extract_csv_fields(lines: DataFrame) -> DataFrame:
    """Extract CSV fields as string columns. The feed has no quoting; extra fields are ignored."""
    n_fields = max(CSV_POSITIONS.values()) + 1
    raw_columns = {
        name: F.get("_fields", position) for name, position in CSV_POSITIONS.items()
    }
    split_df = lines.withColumn("_fields", F.split("line", ",", n_fields + 1))
    return split_df.withColumns(
        {**raw_columns, "_in_format": F.size("_fields") > len(HEADER_COLUMNS)}
    )


def _build_fast_path_json_pattern() -> str:
    """Build a regex capturing the values of a flat object that starts with trade or quote keys."""

    def build_members_pattern(names: Iterable[str]) -> str:
        return ", ?".join(
            f'"{JSON_KEYS[name]}": ?{JSON_NUMBER_PATTERN if name in _NUMBER_PARSERS else _PLAIN_STRING_PATTERN}'
            for name in names
        )

    header = build_members_pattern(name for name in JSON_KEYS if name in HEADER_COLUMNS)
    values = f"(?:{build_members_pattern(TRADE_VALUE_COLUMNS)}|{build_members_pattern(QUOTE_VALUE_COLUMNS)})"
    known_key = "|".join(f'"{key}"' for key in JSON_KEYS.values())
    extra_member = f"(?!{known_key}){_PLAIN_STRING_PATTERN}: ?(?:{_PLAIN_STRING_PATTERN}|{JSON_NUMBER_PATTERN})"
    return rf"\A\{{{header}, ?{values}(?:, ?{extra_member}){{0,{_FAST_PATH_EXTRA_KEYS}}}\}}\z"


def _extract_json_fields(lines: DataFrame) -> DataFrame:
    """Extract JSON fields as string columns, with null for values of the wrong JSON type.

    Lines in the standard layout take a regex fast path that is several times faster than a JSON
    parser. All other lines fall back to the parser.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(JSON_KEYS) + 1)
    )
    fields = F.split(
        F.regexp_replace("line", _build_fast_path_json_pattern(), replacement), "\n"
    )
    is_fast_path = F.size("_fields") > 1
    raw_columns = {}
    for position, (name, key) in enumerate(JSON_KEYS.items()):
        extract_value = (
            strict_json.number_text
            if name in _NUMBER_PARSERS
            else strict_json.string_value
        )
        fallback_value = extract_value(strict_json.get_member(key))
        raw_columns[name] = F.when(is_fast_path, F.get("_fields", position)).otherwise(
            fallback_value
        )
    members_df = strict_json.with_members(
        lines.withColumn("_fields", fields),
        F.when(~is_fast_path, F.col("line")),
        JSON_KEYS.values(),
    )
    return members_df.withColumns(
        {**raw_columns, "_in_format": is_fast_path | F.col("members").isNotNull()}
    )


_FIELD_EXTRACTORS = {"csv": _extract_csv_fields, "json": _extract_json_fields}
FEEDS = tuple(_FIELD_EXTRACTORS)


def parse_feed(
    lines: DataFrame, feed: str, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Parse lines of one format, adding the event columns and a ``reject_reason`` for bad lines.

    ``repairs`` maps column names to expressions that rewrite the raw text before validation.
    """
    rec_type = F.col("rec_type")
    is_valid = F.col("reject_reason").isNull()
    required_when = dict.fromkeys(HEADER_COLUMNS, F.lit(True))
    for type_code, names in VALUE_COLUMNS_BY_TYPE.items():
        required_when.update(dict.fromkeys(names, rec_type == type_code))

    reject_reason = (
        F.when(F.col("line").rlike(r"\A\s*+\z"), "blank_line")
        .when(~F.col("_in_format"), f"malformed_{feed}")
        .when(~rec_type.isin(TRADE, QUOTE), "unknown_record_type")
    )
    for name, is_required in required_when.items():
        reject_reason = reject_reason.when(
            is_required & F.isnull(name), f"unreadable_{name}"
        )

    typed_columns = {
        name: F.when(required_when[name], parse(F.col(name)))
        for name, parse in _PARSERS.items()
    }
    return (
        _FIELD_EXTRACTORS[feed](lines)
        .withColumns(dict(repairs or {}))
        .withColumns(typed_columns)
        # explode blocks predicate pushdown, which would copy all the parsing into later filters.
        .withColumn("reject_reason", F.explode(F.array(reject_reason)))
        .select(
            *lines.columns,
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in RECORD_SCHEMA.names
            ),
            F.when(is_valid, rec_type).otherwise(BAD).alias("partition"),
            "reject_reason",
        )
    )


def parse_lines(lines: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Apply :func:`parse_feed` to each line, using the format named in its ``feed`` column."""
    parsed_dfs = (
        parse_feed(lines.where(F.col("feed") == feed), feed) for feed in feeds
    )
    return reduce(DataFrame.unionByName, parsed_dfs)


def to_events(lines: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Parse the lines of ``feeds`` into the event lake schema."""
    return parse_lines(lines, feeds).select(*EVENT_SCHEMA.names)


def parse_trades_with_size(lines: DataFrame) -> DataFrame:
    """Return valid trades with the ``size`` that some exchanges send, null unless positive."""
    trades = parse_lines(lines).where(F.col("partition") == TRADE)
    is_csv = F.col("feed") == "csv"
    csv_size = F.split_part("line", F.lit(","), F.lit(CSV_POSITIONS["trade_pr"] + 2))
    json_size = strict_json.number_text(strict_json.get_member("size"))
    return (
        strict_json.with_members(trades, F.when(~is_csv, F.col("line")), ["size"])
        .withColumn(
            "size", parse_integer(F.when(is_csv, csv_size).otherwise(json_size))
        )
        .select(
            *HEADER_COLUMNS,
            "trade_pr",
            F.when(F.col("size") > 0, F.col("size")).alias("size"),
        )
    )
