"""Deduplicate trades and quotes, keeping the latest version of each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import (
    IDENTITY_COLUMNS,
    QUOTE,
    RECORD_KEY,
    RECORD_SCHEMA,
    TRADE,
    VALUE_COLUMNS,
    VALUE_COLUMNS_BY_TYPE,
)

# The record key for grouping and joining. Spark sorts by a prefix of the first column and compares
# whole rows only on ties, so the timestamp, which rarely ties, goes first.
TIME_FIRST_KEY = ("event_tm", *(name for name in RECORD_KEY if name != "event_tm"))


def is_trade_or_quote() -> Column:
    """Return a predicate matching trade and quote events, excluding malformed records."""
    return F.col("partition").isin(TRADE, QUOTE)


def values_for_record_type() -> dict[str, Column]:
    """Return a lake event's value columns, with those of the other record type set to null."""
    return {
        name: F.when(F.col("partition") == rec_type, F.col(name))
        for rec_type, names in VALUE_COLUMNS_BY_TYPE.items()
        for name in names
    }


def select_loadable_versions(events: DataFrame) -> DataFrame:
    """Return the trades and quotes with non-null identity columns and arrival time."""
    return (
        events.where(is_trade_or_quote())
        .dropna(subset=[*IDENTITY_COLUMNS, "arrival_tm"])
        .withColumns({"rec_type": F.col("partition"), **values_for_record_type()})
        .select(*RECORD_SCHEMA.names)
    )


def version_precedence(value_columns: tuple[str, ...] = VALUE_COLUMNS) -> Column:
    """Return a struct sort key that is greatest for the version to keep.

    The latest arrival takes precedence. Ties are broken by the value columns, with null lowest
    and NaN highest, so the result is deterministic regardless of row order.
    """
    return F.struct("arrival_tm", *value_columns)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full latest version of each record, for trades, quotes or both together.

    Versions are aggregated map-side before the shuffle, so heavy duplication does not cause skew.
    """
    value_columns = tuple(name for name in VALUE_COLUMNS if name in versions.columns)
    return (
        versions.groupBy(*TIME_FIRST_KEY)
        .agg(F.max(version_precedence(value_columns)).alias("accepted"))
        .select(*RECORD_KEY, "accepted.*")
        .select(*versions.columns)
    )
