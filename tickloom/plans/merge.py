"""Upsert late-arriving records and corrections into existing trade and quote tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import is_in_dates
from tickloom.operators.calendar import trade_dates
from tickloom.operators.joins import broadcast_if_small, union_by_name
from tickloom.operators.versions import (
    TIME_FIRST_KEY,
    get_latest_versions,
    select_loadable_versions,
)
from tickloom.runtime.concurrency import map_concurrently
from tickloom.schemas import IDENTITY_COLUMNS, QUOTE, RECORD_KEY, TRADE
from tickloom.sources.store import DatePartitionedTable, MarketStore


def merge_versions(incoming: DataFrame, table: DatePartitionedTable) -> list[date]:
    """Upsert versions of one record type and return the affected dates.

    Only those date partitions are rewritten. Stored and incoming versions are deduplicated by the
    same rule, so the merge is idempotent and independent of batching and order.
    """
    incoming = incoming.select(*table.schema.names)
    return table.upsert(
        incoming,
        IDENTITY_COLUMNS,
        lambda stored: get_latest_versions(incoming.unionByName(stored)),
    )


def merge_events(events: DataFrame, store: MarketStore) -> dict[str, list[date]]:
    """Upsert lake events into both tables and return the affected dates by record type."""

    def merge_record_type(rec_type: str) -> tuple[str, list[date]]:
        incoming = select_loadable_versions(
            events.where(F.col("partition") == rec_type)
        )
        return rec_type, merge_versions(incoming, store.table_of_type[rec_type])

    return dict(map_concurrently(store.spark, (TRADE, QUOTE), merge_record_type))


def preview_merge(events: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Classify each incoming record as insert, update, replay or stale, without merging it."""
    versions = select_loadable_versions(events)
    incoming = versions.groupBy(*TIME_FIRST_KEY).agg(
        F.count("*").alias("incoming_rows"),
        F.max("arrival_tm").alias("incoming_arrival_tm"),
    )
    stored = union_by_name(
        df.select(F.lit(rec_type).alias("rec_type"), *IDENTITY_COLUMNS, "arrival_tm")
        for rec_type, df in ((TRADE, trades), (QUOTE, quotes))
    ).where(is_in_dates("trade_dt", trade_dates(events)))
    # Few incoming records are for stored dates; semi-join first to avoid shuffling unmatched rows.
    late_keys = versions.where(is_in_dates("trade_dt", trade_dates(stored))).select(
        *RECORD_KEY
    )
    matched = stored.join(
        broadcast_if_small(late_keys.distinct()), list(TIME_FIRST_KEY), "left_semi"
    )
    incoming_tm = F.col("incoming_arrival_tm")
    stored_tm = F.col("arrival_tm")
    action = (
        F.when(stored_tm.isNull(), "insert")
        .when(incoming_tm > stored_tm, "update")
        .when(incoming_tm == stored_tm, "replay")
        .otherwise("stale")
    )
    return incoming.join(matched, list(TIME_FIRST_KEY), "left").select(
        *RECORD_KEY,
        "incoming_rows",
        incoming_tm,
        stored_tm.alias("stored_arrival_tm"),
        action.alias("action")
    )
