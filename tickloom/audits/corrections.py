"""Audits of exchange corrections and their timing. Each function takes event lake rows."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import calendar_day, to_micros, timestamp_ntz_lit
from tickloom.operators.joins import with_group_aggregates
from tickloom.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    count,
    next_value,
    window_max,
)
from tickloom.operators.versions import (
    TIME_FIRST_KEY,
    is_trade_or_quote,
    version_precedence,
    select_loadable_versions,
)
from tickloom.schemas import (
    FEED_DAY_KEY,
    QUOTE,
    QUOTE_SCHEMA,
    RECORD_KEY,
    RECORD_SCHEMA,
    VALUE_COLUMNS,
)

_DELIVERY_KEY = (*TIME_FIRST_KEY, "arrival_tm")


def build_version_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each record's versions and their validity intervals."""
    versions = select_loadable_versions(events)
    deliveries = versions.groupBy(*_DELIVERY_KEY).agg(
        F.max(F.struct(*VALUE_COLUMNS)).alias("accepted")
    )
    records = OrderedGroups.of(
        deliveries, TIME_FIRST_KEY, ["arrival_tm"], sized_like=versions
    )
    return records.scan(
        version_nb=count(), valid_to=next_value("arrival_tm")
    ).rows.select(
        *RECORD_KEY,
        F.col("version_nb").cast("int"),
        F.col("arrival_tm").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "accepted.*",
    )


def get_records_as_of(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of the records as of ``cutoff``, flagging those superseded later."""
    arrived_by_cutoff = F.col("arrival_tm") <= timestamp_ntz_lit(cutoff)
    return (
        select_loadable_versions(events)
        .groupBy(*TIME_FIRST_KEY)
        .agg(
            F.max(F.when(arrived_by_cutoff, version_precedence())).alias("known"),
            F.bool_or(~arrived_by_cutoff).alias("superseded_later"),
        )
        .where(F.col("known").isNotNull())
        .select(*RECORD_KEY, "known.*", "superseded_later")
        .select(*RECORD_SCHEMA.names, "superseded_later")
    )


def find_changed_fields(events: DataFrame) -> DataFrame:
    """Return one row per price or size that differs between a record's first and final versions."""
    earliest_first = F.struct(
        (-to_micros("arrival_tm")).alias("earliness"), "arrival_tm", *VALUE_COLUMNS
    )
    first, final = F.col("first"), F.col("final")
    fields = (
        F.struct(
            F.lit(name).alias("field_name"),
            first[name].cast("double").alias("old_value"),
            final[name].cast("double").alias("new_value"),
        )
        for name in VALUE_COLUMNS
    )
    return (
        select_loadable_versions(events)
        .groupBy(*TIME_FIRST_KEY)
        .agg(
            F.max(earliest_first).alias("first"),
            F.max(version_precedence()).alias("final"),
        )
        .where(first["arrival_tm"] < final["arrival_tm"])
        .select(
            *RECORD_KEY,
            F.inline(F.array(*fields)),
            first["arrival_tm"].alias("first_arrival_tm"),
            final["arrival_tm"].alias("final_arrival_tm"),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _get_distinct_versions(events: DataFrame) -> DataFrame:
    """Deduplicate versions, adding ``n_rows``, rank, and per-record count and last arrival time."""
    versions = select_loadable_versions(events)
    distinct_versions = versions.groupBy(*_DELIVERY_KEY, *VALUE_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    order_by = ["arrival_tm", *VALUE_COLUMNS]
    records = OrderedGroups.of(
        distinct_versions, TIME_FIRST_KEY, order_by, sized_like=versions
    )
    return records.scan(
        variant_nb=count(),
        record_variants=count(WindowFrame.ALL),
        last_arrival_tm=window_max("arrival_tm", WindowFrame.ALL),
    ).rows


def find_version_conflicts(events: DataFrame) -> DataFrame:
    """Find conflicting versions with the same arrival time, unresolved unless superseded later."""
    return (
        _get_distinct_versions(events)
        .where(F.col("record_variants") > 1)
        .groupBy(*RECORD_KEY, "arrival_tm")
        .agg(
            F.count("*").alias("n_variants"),
            F.sum("n_rows").alias("n_rows"),
            (F.max("last_arrival_tm") == F.col("arrival_tm")).alias("unresolved"),
        )
        .where(F.col("n_variants") > 1)
    )


def reconcile(events: DataFrame) -> DataFrame:
    """Break down event lake row counts into duplicate, superseded, conflicting and loaded rows."""
    is_superseded = F.col("arrival_tm") < F.col("last_arrival_tm")
    n_records = F.count_if(F.col("variant_nb") == 1)
    return (
        _get_distinct_versions(events)
        .groupBy(*FEED_DAY_KEY, "rec_type")
        .agg(
            F.sum("n_rows").alias("rows_in"),
            F.sum(F.col("n_rows") - 1).alias("repeated_rows"),
            F.count_if(is_superseded).alias("superseded_rows"),
            (F.count_if(~is_superseded) - n_records).alias("conflicting_rows"),
            n_records.alias("loaded_rows"),
        )
    )


def look_up_versions(
    events: DataFrame, trade_dt: date, symbol: str, sequence_numbers: Sequence[int]
) -> DataFrame:
    """Return all delivered rows for the given records, in order, flagging the latest arrivals."""
    matching_events = events.where(
        is_trade_or_quote()
        & (F.col("trade_dt") == calendar_day(trade_dt))
        & (F.col("symbol") == symbol)
        & F.col("event_seq_nb").isin(list(sequence_numbers))
    )
    versions = matching_events.withColumn("rec_type", F.col("partition")).select(
        *RECORD_SCHEMA.names
    )
    is_latest = F.coalesce(
        F.col("arrival_tm") == F.col("latest_arrival_tm"), F.lit(False)
    )
    return (
        with_group_aggregates(
            versions, RECORD_KEY, latest_arrival_tm=F.max("arrival_tm")
        )
        .withColumn("is_latest", is_latest)
        .orderBy("trade_dt", "symbol", "event_seq_nb", "exchange", "arrival_tm")
        .withColumnsRenamed({"symbol": "stock_symbol", "exchange": "stock_exchange"})
    )


def get_latest_by_sequence_number(events: DataFrame) -> DataFrame:
    """Return the latest quotes per date, symbol and sequence number, keeping ties.

    This coarser key lets one exchange's quote supersede another's. Use it only to reproduce
    loads that were deduplicated this way.
    """
    dedup_key = ["trade_dt", "symbol", "event_seq_nb"]
    quotes = events.where(F.col("partition") == QUOTE).dropna(
        subset=[*dedup_key, "arrival_tm"]
    )
    return (
        with_group_aggregates(quotes, dedup_key, last_arrival_tm=F.max("arrival_tm"))
        .where(F.col("arrival_tm") == F.col("last_arrival_tm"))
        .select(*QUOTE_SCHEMA.names)
    )
