"""Audit queries that run against a market archive."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.audits import (
    corrections,
    delivery,
    landed_files,
    numbering,
    rates,
    sketches,
)
from tickloom.audits.validation import find_misspelt_symbols, validate_events
from tickloom.operators.calendar import trade_dates
from tickloom.runtime.scratch import new_workspace
from tickloom.sources.archive import read_events, read_lines, read_quotes, read_records
from tickloom.sources.store import overwrite_date_partitions


def landing_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the trade, quote, bad, duplicate and late lines in each landed file.

    Comparing files reveals corrupt or backdated deliveries.
    """
    return landed_files.audit_files(read_lines(spark, archive))


def redelivered_files(spark: SparkSession, archive: str) -> DataFrame:
    """Find files that were redelivered under a different name.

    Ingestion tracks files by path, so each of these would load duplicate rows.
    """
    return landed_files.find_redeliveries(read_lines(spark, archive))


def json_field_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report the JSON feed's keys and value types per day.

    Ingestion ignores new keys and rejects changed types, in both cases without warning.
    """
    return landed_files.detect_schema_drift(read_lines(spark, archive, ["json"]))


def validate_market_events(spark: SparkSession, archive: str) -> DataFrame:
    """Validate the lake's trades and quotes and read back the quarantined rows.

    A well-formed line can still contain an invalid price or timestamp.
    """
    return validate_events(
        read_events(spark, archive), new_workspace(spark, "validation")
    ).failed


def misspelt_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Find stored symbols that differ from another only in case or surrounding spaces.

    Their records match no last trade or closing price until the symbol is corrected.
    """
    return find_misspelt_symbols(read_records(spark, archive))


def record_version_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write the record version history to a table partitioned by trade date and read it back.

    This audit trail gives the price that the tables showed for a record at any point in time.
    """
    events = read_events(spark, archive)
    return overwrite_date_partitions(
        corrections.build_version_history(events),
        new_workspace(spark, "history"),
        file_order=["symbol", "event_tm"],
        n_dates=len(trade_dates(events)),
    ).read()


def records_as_known_at(
    spark: SparkSession, archive: str, cutoff: datetime = datetime(2025, 2, 25, 13)
) -> DataFrame:
    """Return a point-in-time snapshot of trades and quotes as of ``cutoff``.

    Excluding later corrections avoids look-ahead bias in backtests.
    """
    return corrections.get_records_as_of(read_events(spark, archive), cutoff)


def inspect_record_versions(
    spark: SparkSession,
    archive: str,
    trade_dt: date = date(2025, 2, 24),
    symbol: str = "ZQVA",
    sequence_numbers: Sequence[int] = (1, 10),
) -> DataFrame:
    """Return all delivered versions of the given records, flagging the latest arrivals.

    Use this to quickly check whether a correction has arrived.
    """
    events = read_events(spark, archive)
    return corrections.look_up_versions(events, trade_dt, symbol, sequence_numbers)


def latest_quote_per_sequence(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest quotes per date, symbol and sequence number.

    This reproduces loads deduplicated on that coarser key, for comparison.
    """
    return corrections.get_latest_by_sequence_number(read_events(spark, archive))


def eod_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile row counts between the event lake and the end-of-day load.

    The categories sum to the input row count, so every row is accounted for.
    """
    return corrections.reconcile(read_events(spark, archive))


def correction_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the prices and sizes changed by corrections.

    This distinguishes actual changes from records that were only resent.
    """
    return corrections.find_changed_fields(read_events(spark, archive))


def conflicting_versions(spark: SparkSession, archive: str) -> DataFrame:
    """Find records delivered with different values at the same arrival time.

    The load breaks these ties by value, but only the exchange can confirm the correct version.
    """
    return corrections.find_version_conflicts(read_events(spark, archive))


def sequence_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find ranges of missing sequence numbers.

    These identify the records to request from the exchange for retransmission.
    """
    return numbering.find_missing_sequence_numbers(read_records(spark, archive))


def reused_sequence_numbers(spark: SparkSession, archive: str) -> DataFrame:
    """Find sequences that reused numbers within a day, and when the reuse began.

    A sequence reset masks gaps and makes retransmission requests ambiguous.
    """
    return numbering.find_reused_sequence_numbers(read_records(spark, archive))


def feed_volume_shortfalls(spark: SparkSession, archive: str) -> DataFrame:
    """Find days when an exchange has less than half its baseline record count, or no records.

    Closing prices for these days are missing or based on incomplete trade data.
    """
    return delivery.find_volume_shortfalls(read_records(spark, archive))


def arrival_latency_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Report how long each exchange takes to deliver records and finish correcting them.

    Use this to decide how long the end-of-day load should wait for late data.
    """
    return delivery.compute_latency_profile(read_events(spark, archive))


def feed_silences(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps longer than five minutes in each exchange's feed.

    High activity on other exchanges during a gap indicates an outage rather than a quiet market.
    """
    return delivery.find_feed_gaps(read_records(spark, archive))


def peak_message_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each exchange's daily peak rates over one-second and one-minute sliding windows.

    Feed consumers must be sized for peak rather than average throughput.
    """
    return rates.compute_peak_rates(read_records(spark, archive))


def approx_spread_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate quantiles of the relative spread per day and exchange, without sorting the quotes.

    Tail quantiles reveal wide-spread days that the mean would hide.
    """
    return sketches.estimate_spread_quantiles(read_quotes(spark, archive))


def approx_busiest_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate which symbols dominate each exchange's daily quote traffic.

    These hot keys are candidates for dedicated capacity downstream.
    """
    return sketches.estimate_busiest_symbols(read_quotes(spark, archive))


def approx_distinct_records(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily and cumulative distinct record counts per exchange and arrival date.

    Cumulative counts come from stored daily sketches, which avoids rescanning historical data.
    """
    path = new_workspace(spark, "sketches")
    sketch_table = sketches.save_record_sketches(read_events(spark, archive), path)
    return sketches.estimate_distinct_records(sketch_table.read())
