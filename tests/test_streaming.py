"""Streaming tests for late, duplicate and out-of-order data. Jobs restart from checkpoint for every batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.faults import stopped_at
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    at,
    make_df,
    make_quote,
    make_arrow_table,
    make_trade,
    values,
)
from tickloom.runtime.files import HadoopFileSystem
from tickloom.schemas import EVENT_SCHEMA, RECORD_SCHEMA, TRADE_SCHEMA
from tickloom.sources.archive import StaticHistory
from tickloom.streaming import lake_jobs, market_jobs
from tickloom.streaming.enrichment import create_enrichment_job
from tickloom.streaming.heartbeats import Heartbeats
from tickloom.streaming.job import StreamJob
from tickloom.streaming.sinks import SnapshotTable


class FileStreamSource:
    """An event stream that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = spark.readStream.schema(EVENT_SCHEMA).parquet(str(folder))

    def deliver(self, job: StreamJob, *events: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(events, EVENT_SCHEMA),
            self.folder / f"{file_index}.parquet",
        )
        job.catch_up()


def force_last_batch_replay(job: StreamJob) -> None:
    """Replay the last batch, simulating a crash between the output write and the checkpoint commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    job.catch_up()


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def heartbeats(spark, tmp_path) -> Heartbeats:
    return Heartbeats(spark, str(tmp_path / "heartbeats"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_stale_version_does_not_overwrite_newer_record(inbox, output):
    job = lake_jobs.corrections_job(inbox.stream, output)
    newer_trade = make_trade("10:00", 1.0, arrived="12:00")
    unrelated_trade = make_trade("10:01", 3.0)
    inbox.deliver(job, newer_trade)
    inbox.deliver(job, make_trade("10:00", 2.0, arrived="11:00"), unrelated_trade)
    force_last_batch_replay(job)
    assert_same_rows(job.read(), values([newer_trade, unrelated_trade], RECORD_SCHEMA))


def test_drops_duplicates_and_emits_corrections(inbox, output):
    job = lake_jobs.distinct_contents_job(inbox.stream, output)
    null_key_trade = {
        **make_trade("10:00", float("nan"), symbol=None),
        "trade_dt": None,
    }
    inbox.deliver(job, make_trade("10:00", 1.0), null_key_trade)
    inbox.deliver(
        job,
        make_trade("10:00", 1.0, arrived="23:00"),
        make_trade("10:00", 2.0),
        null_key_trade,
    )
    force_last_batch_replay(job)
    assert_same_rows(job.read().select("trade_pr"), [(1.0,), (2.0,), (float("nan"),)])


def test_corrections_recompute_bar_high_and_delete_empty_bars(inbox, output):
    job = lake_jobs.corrected_bars_job(inbox.stream, output)
    inbox.deliver(
        job,
        make_trade("10:00", 900.0),
        make_trade("10:04", 10.0),
        make_trade("11:00", 5.0, day=FRIDAY),
    )
    inbox.deliver(
        job,
        make_trade("10:00", 9.0, arrived="18:00"),
        make_trade("11:00", None, day=FRIDAY, arrived="18:00"),
    )
    force_last_batch_replay(job)
    assert_same_rows(
        job.read(), [(MONDAY, "AAA", at("10:00"), 9.0, 10.0, 9.0, 10.0, 2)]
    )


def test_top_of_book_applies_corrections_only_to_current_quote(inbox, output):
    job = lake_jobs.top_of_book_job(inbox.stream, output)
    inbox.deliver(
        job,
        make_quote("10:00", 1.0),
        make_quote("10:01", 2.0),
        make_quote("10:01", 3.0, exchange="Y"),
    )
    older_quote_correction = make_quote("10:00", 8.0, arrived="18:00")
    inbox.deliver(
        job,
        older_quote_correction,
        make_quote("10:01", 0.5, exchange="Y", arrived="18:00"),
    )
    assert_same_rows(job.read().select("exchange", "bid_pr"), [("X", 2.0), ("Y", 0.5)])


def test_late_trade_counts_once_per_sliding_window(inbox, output):
    job = market_jobs.create_sliding_average_job(inbox.stream, output)
    inbox.deliver(job, make_trade("10:00", 10.0), make_trade("10:00", 1.0, day=TUESDAY))
    inbox.deliver(job, make_trade("10:25", 20.0))
    force_last_batch_replay(job)
    multi_trade_windows_df = (
        job.read().where("n_trades > 1").select("window_start", "n_trades", "avg_pr")
    )
    assert_same_rows(multi_trade_windows_df, [(at("10:00"), 2, 15.0)])
    assert job.read().count() == 17


def test_late_arriving_earlier_breach_replaces_alert_for_new_day(spark, inbox, output):
    history = StaticHistory(
        make_df(spark, [make_trade("16:00", 100.0, day=FRIDAY)], TRADE_SCHEMA)
    )
    job = market_jobs.create_price_alerts_job(inbox.stream, history, output)
    inbox.deliver(
        job,
        make_trade("09:45", 105.0),
        make_trade("11:00", 110.0),
        make_trade("12:00", 90.0),
    )
    inbox.deliver(job, make_trade("10:00", 106.0), make_trade("13:00", 80.0))
    assert_same_rows(
        job.read().select("direction", "trade_pr"), [("up", 106.0), ("down", 90.0)]
    )


def test_price_alerts_fail_until_prior_close_is_stored(spark, inbox, store, output):
    store.trades.replace_dates(make_df(spark, [make_trade("16:00", 100.0, day=FRIDAY)]))
    job = market_jobs.create_price_alerts_job(inbox.stream, store.trades, output)
    inbox.deliver(job, make_trade("16:00", 104.0))
    with pytest.raises(StreamingQueryException, match="must be stored"):
        inbox.deliver(
            job,
            make_trade("10:00", 106.0, day=TUESDAY),
            make_trade("11:00", 98.0, day=TUESDAY),
        )

    store.trades.replace_dates(make_df(spark, [make_trade("16:00", 104.0)]))
    job.catch_up()
    assert_same_rows(job.read().select("trade_pr", "prior_last_pr"), [(98.0, 104.0)])


def test_previous_snapshot_is_readable_after_interrupted_write(spark, output):
    table = SnapshotTable(spark, output, spark.range(0).schema)
    for n_rows in (1, 2):
        table.write(spark.range(n_rows))
    with stopped_at(HadoopFileSystem, "write_text"):
        table.write(spark.range(3))
    assert table.read().count() == 2


def test_quote_bursts_job_logs_dropped_late_rows(inbox, heartbeats, output, caplog):
    job = market_jobs.create_quote_bursts_job(inbox.stream, heartbeats, output)
    inbox.deliver(job, make_quote("12:00"))
    inbox.deliver(job, make_quote("10:00"))
    assert "dropped 1 rows" in caplog.text


def test_enrichment_batch_does_not_read_state_partitions_of_other_dates(
    spark, tmp_path, heartbeats, output
):
    trades = FileStreamSource(spark, tmp_path / "trades")
    quotes = FileStreamSource(spark, tmp_path / "quotes")
    job = create_enrichment_job(trades.stream, quotes.stream, heartbeats, output)
    heartbeats.announce(at("23:00", FRIDAY))
    trades.deliver(job, make_trade("10:00", 1.0, day=FRIDAY))
    state_files = list(Path(output, "carries", f"trade_dt={FRIDAY}").rglob("*.parquet"))
    for path in state_files:
        path.write_text("made unreadable for the test")
    trades.deliver(job, make_trade("10:00", 2.0), make_trade("12:00", 3.0))
    quotes.deliver(job, make_quote("11:00"))
    assert state_files and job.read().first().last_trade_pr == 2.0


def test_burst_spans_batches_and_gaps_of_exactly_one_second(inbox, heartbeats, output):
    job = market_jobs.create_quote_bursts_job(
        inbox.stream, heartbeats, output, min_quotes=3
    )
    inbox.deliver(
        job,
        make_quote("10:00:00"),
        make_quote("10:00:01"),
        make_quote("10:00:02", symbol="BBB"),
    )
    inbox.deliver(
        job,
        make_quote("10:00:02"),
        make_quote("10:00:02"),
        make_quote("10:00:03.000001"),
    )
    heartbeats.announce(at("16:00"))
    job.catch_up()
    assert_same_rows(
        job.read(), [(MONDAY, "AAA", "X", at("10:00:00"), at("10:00:02"), 4)]
    )


def test_enrichment_buffers_quotes_for_trades_regardless_of_arrival_order(
    spark, tmp_path, heartbeats, output
):
    trades = FileStreamSource(spark, tmp_path / "trades")
    quotes = FileStreamSource(spark, tmp_path / "quotes")
    job = create_enrichment_job(trades.stream, quotes.stream, heartbeats, output)
    quotes.deliver(job, make_quote("09:00"), make_quote("10:00"))
    trades.deliver(job, make_trade("09:40", 10.0), make_trade("10:00", 20.0))
    trades.deliver(
        job,
        make_trade("10:00", 60.0, number=2),
        make_trade("12:00", None),
        make_trade("15:00", 7.0),
    )
    quotes.deliver(job, make_quote("14:00"))
    force_last_batch_replay(job)
    quotes.deliver(job, make_quote("14:30"), make_quote("15:00"))
    heartbeats.announce(at("16:00"))
    job.catch_up()

    assert_same_rows(
        job.read().select("event_tm", "last_trade_pr", "last_mov_avg_pr"),
        [
            (at("09:00"), None, None),
            *((at(time), 60.0, 30.0) for time in ("10:00", "14:00", "14:30")),
            (at("15:00"), 7.0, 7.0),
        ],
    )
