"""Tests for quote enrichment and the daily run, using a dataset small enough to verify by hand."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan, table_to_rows
from tests.faults import stopped_at
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    get_partition_file_mtimes,
    make_df,
    write_landing_file,
    make_quote,
    make_trade,
)
from tickloom import schemas
from tickloom.operators.slices import KeySample
from tickloom.plans import daily_run, publishing
from tickloom.plans.checks import RowCountError, require_same_counts
from tickloom.plans.daily_run import run_daily, open_run_journal
from tickloom.plans.publishing import publish_enriched_quotes, publish_history, restate
from tickloom.plans.views import register_views
from tickloom.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, MIN_SLICE_ROWS
from tickloom.sources.replay import restore_store
from tickloom.sources.store import MarketStore, get_table_path

TRADES = [
    make_trade("15:29:59.999999", 900.0, day=FRIDAY),
    make_trade("15:30", 6.0, day=FRIDAY, exchange="Y"),
    make_trade("16:00", 10.0, day=FRIDAY),
    make_trade("10:00", 12.0),
    make_trade("10:30", 14.0, exchange="Y"),
]
QUOTES = [
    make_quote("09:59", number=1),
    make_quote("10:30", number=2),
    make_quote("15:00", number=3, exchange="Z"),
    make_quote("10:00", number=4, day=TUESDAY),
]

# (sequence number, last trade price, moving average, bid minus prior close).
# The bid is 10; the prior close is 8 for Monday and 12 for Tuesday.
EXPECTED_ENRICHED = [
    (1, None, None, 2.0),
    (2, 14.0, 13.0, 2.0),
    (3, 14.0, 13.0, None),
    (4, None, None, -2.0),
]

# This correction raises Friday's close on exchange X from 8 to 9.
LATE_TRADE = make_trade("16:00", 12.0, day=FRIDAY, arrived="23:00")
EXPECTED_RESTATED = [(1, None, None, 1.0), (2, 14.0, 13.0, 1.0), *EXPECTED_ENRICHED[2:]]

MISTYPED_YEAR_TRADE = make_trade("10:00", 1.0, day=date(25, 3, 10))


def read_published(store):
    columns = ("event_seq_nb", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv")
    return store.enriched.read().select(*columns)


@pytest.fixture
def loaded(spark, store):
    store.trades.replace_dates(make_df(spark, TRADES))
    store.quotes.replace_dates(make_df(spark, QUOTES))
    return store


def test_nightly_job_reads_only_target_and_prior_day_partitions(loaded):
    publish_enriched_quotes(loaded, [MONDAY])
    for path in {
        **get_partition_file_mtimes(loaded.trades, FRIDAY),
        **get_partition_file_mtimes(loaded.quotes, MONDAY),
    }:
        path.write_text("made unreadable for the test")
    publish_enriched_quotes(loaded, [TUESDAY])
    assert_same_rows(read_published(loaded), EXPECTED_ENRICHED)


def test_views_read_only_target_and_prior_day_partitions(spark, loaded):
    for path in {
        **get_partition_file_mtimes(loaded.trades, FRIDAY),
        **get_partition_file_mtimes(loaded.quotes, MONDAY),
    }:
        path.write_text("made unreadable for the test")
    register_views(loaded.trades, loaded.quotes, [TUESDAY])
    assert_same_rows(
        spark.sql("SELECT event_seq_nb, bid_pr_mv FROM quote_movement"), [(4, -2.0)]
    )


def test_failed_row_count_check_preserves_published_quotes(loaded, monkeypatch):
    publish_enriched_quotes(loaded)
    monkeypatch.setattr(
        publishing, "enrich_quotes", lambda *_: loaded.enriched.read().limit(1)
    )
    with pytest.raises(RowCountError):
        publish_enriched_quotes(loaded)
    assert_same_rows(read_published(loaded), EXPECTED_ENRICHED)


def test_enrichment_samples_keys_once(loaded, monkeypatch):
    calls, original_of = [], KeySample.of
    monkeypatch.setattr(
        KeySample, "of", lambda *args: calls.append(args) or original_of(*args)
    )
    publish_enriched_quotes(loaded)
    assert len(calls) == 1


def test_restatement_limits_rows_per_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, "50")
    store = MarketStore(session, str(tmp_path))
    symbols = [f"S{i}" for i in range(300)]
    store.quotes.replace_dates(
        make_df(session, [make_quote("10:30", symbol=symbol) for symbol in symbols])
    )

    restate(
        make_df(
            session, [make_trade("10:00", 5.0, symbol=symbol) for symbol in symbols]
        ),
        store,
    )
    restated_df = store.enriched.read().withColumn("file", F.input_file_name())
    assert_same_rows(
        restated_df.select("symbol", "last_trade_pr"),
        [(symbol, 5.0) for symbol in symbols],
    )
    assert (
        max(n_rows for _, n_rows in restated_df.groupBy("file").count().collect()) <= 50
    )


@pytest.fixture
def crowded_instant(spark):
    """Return quotes with one symbol and timestamp, sized at three times the task row limit per core."""
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, "50")
    sequence_numbers = range(150 * spark.sparkContext.defaultParallelism)
    quotes = [make_quote("10:30", number=seq_nb) for seq_nb in sequence_numbers]
    return make_df(session, quotes, schemas.QUOTE_SCHEMA).coalesce(1)


def get_max_rows_per_file(table):
    return max(
        n_rows
        for _, n_rows in table.read().groupBy(F.input_file_name()).count().collect()
    )


def test_restoring_large_archive_limits_rows_per_task(crowded_instant, tmp_path):
    session = crowded_instant.sparkSession
    archive = str(tmp_path)
    crowded_instant.write.parquet(get_table_path(archive, "eod_quotes"))
    make_df(session, TRADES, schemas.TRADE_SCHEMA).write.parquet(
        get_table_path(archive, "eod_trades")
    )
    store = restore_store(session, archive)
    assert_same_rows(store.quotes.read(), table_to_rows(crowded_instant))
    assert get_max_rows_per_file(store.quotes) <= 60


def test_correcting_large_file_limits_rows_per_task(crowded_instant, tmp_path):
    store = MarketStore(crowded_instant.sparkSession, str(tmp_path))
    store.quotes.replace_dates(crowded_instant)
    restate(
        make_df(store.spark, [make_quote("10:30", 9.0, number=7, arrived="23:00")]),
        store,
    )
    expected_bids = [
        (seq_nb, 9.0 if seq_nb == 7 else 10.0)
        for seq_nb in range(crowded_instant.count())
    ]
    assert_same_rows(
        store.quotes.read().select("event_seq_nb", "bid_pr"), expected_bids
    )
    assert get_max_rows_per_file(store.quotes) <= 60


def publish_skewed_symbol(session, output_dir):
    """Publish 300 quotes, supplied in reverse time order, for a symbol that requires slicing."""
    session.conf.set(MAX_TASK_ROWS.key, "100")
    session.conf.set(MIN_SLICE_ROWS.key, "2")
    times = [f"{hour}:{minute:02}" for hour in range(10, 15) for minute in range(60)]
    quotes = [
        make_quote(time, number=n, exchange="XY"[n % 2])
        for n, time in enumerate(times[::-1])
    ]
    table = MarketStore(session, str(output_dir)).enriched
    trades_df = make_df(session, TRADES, schemas.TRADE_SCHEMA)
    publish_history(make_df(session, quotes, schemas.QUOTE_SCHEMA), trades_df, table)


def test_writing_skewed_symbol_adds_no_extra_sort(spark, tmp_path, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        # Spark requires this sort order when writing output partitioned by date.
        plans.append(get_query_plan(writer._df.sortWithinPartitions("trade_dt")))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    publish_skewed_symbol(spark.newSession(), tmp_path)
    assert [
        len(re.findall(r"\(\d+\) Sort\nInput .*bid_size", plan)) for plan in plans
    ] == [1, 1]


@pytest.mark.parametrize("broadcast_bytes", [0, MAX_BROADCAST_BYTES.default])
def test_published_files_are_sorted_regardless_of_join_strategy(
    spark, tmp_path, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.key, str(broadcast_bytes))
    publish_skewed_symbol(session, tmp_path)
    times_per_file = [
        pq.read_table(path)["event_tm"].to_pylist() for path in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, times_per_file)) == 300 and all(
        times == sorted(times) for times in times_per_file
    )


def test_batched_backfill_uses_closing_prices_from_previous_batch(loaded):
    publish_enriched_quotes(loaded, dates_per_job=1)
    assert_same_rows(read_published(loaded), EXPECTED_ENRICHED)


def test_late_trade_restates_only_next_trading_day(spark, loaded):
    publish_enriched_quotes(loaded)
    assert_same_rows(read_published(loaded), EXPECTED_ENRICHED)
    tuesday_mtimes = get_partition_file_mtimes(loaded.enriched, TUESDAY)

    assert restate(make_df(spark, [LATE_TRADE]), loaded) == [MONDAY]
    assert_same_rows(read_published(loaded), EXPECTED_RESTATED)
    assert get_partition_file_mtimes(loaded.enriched, TUESDAY) == tuesday_mtimes


def test_row_count_check_detects_per_date_mismatch(spark):
    with pytest.raises(RowCountError):
        require_same_counts(
            make_df(spark, QUOTES[:3]), make_df(spark, QUOTES[1:]), ["trade_dt"]
        )


def test_late_record_corrects_stored_date_missing_from_lake(spark, loaded, tmp_path):
    write_landing_file(tmp_path / "landing", f"csv/{TUESDAY}/X/late.txt", LATE_TRADE)
    run_daily(spark, str(tmp_path / "landing"), loaded.root)
    assert loaded.trades.read().count() == len(TRADES)
    assert_same_rows(read_published(loaded), EXPECTED_RESTATED[:3])


def test_daily_run_stops_on_failure_resumes_and_ingests_late_files(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    write_landing_file(
        landing, f"csv/{MONDAY}/X/trades.txt", *TRADES, "", MISTYPED_YEAR_TRADE
    )
    write_landing_file(landing, f"json/{MONDAY}/X/quotes.txt", *QUOTES, *QUOTES)

    def get_step_statuses() -> list[tuple[str, str]]:
        entries = open_run_journal(spark, output).entries
        return [
            (entry.step, entry.status) for entry in entries if entry.status != "running"
        ]

    with stopped_at(daily_run, "merge_events"):
        run_daily(spark, str(landing), output)
    assert get_step_statuses() == [("ingest", "success"), ("end_of_day_load", "failed")]

    with stopped_at(daily_run, "publish_enriched_quotes"):
        run_daily(spark, str(landing), output)
    assert_same_rows(
        read_published(run_daily(spark, str(landing), output)), EXPECTED_ENRICHED
    )
    assert get_step_statuses()[-3:] == [
        ("publish", "failed"),
        ("ingest", "success"),
        ("publish", "success"),
    ]

    write_landing_file(landing, f"csv/{TUESDAY}/X/late.txt", LATE_TRADE)
    assert_same_rows(
        read_published(run_daily(spark, str(landing), output, [TUESDAY])),
        EXPECTED_RESTATED,
    )
