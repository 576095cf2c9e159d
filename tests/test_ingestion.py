"""Tests for ingesting landing files into the lake. All lines, valid or malformed, are synthetic."""

import gzip
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at
from tests.market import (
    BAD_EVENT,
    MONDAY,
    TUESDAY,
    get_data_file_mtimes,
    to_feed_line,
    make_df,
    write_landing_file,
    make_quote,
    make_trade,
    values,
)
from tickloom.definitions import load_sql_definition
from tickloom.plans import compaction
from tickloom.plans.compaction import compact_lake
from tickloom.plans.ingestion import ingest_new_files, quarantine_lines, rebuild_lake
from tickloom.plans.queries import quarantine_bad_lines
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.journal import Journal
from tickloom.sources.archive import read_events
from tickloom.sources.lake import EventLake
from tickloom.sources.landing import Landing
from tickloom.streaming.lake_jobs import corrections_job, create_ingestion_job

TRADE = make_trade("10:00", 10.0)
QUOTE = make_quote("10:01", day=TUESDAY)


@pytest.fixture
def drop(tmp_path) -> Path:
    root = tmp_path / "landing [1]"
    write_landing_file(root, f"csv/{MONDAY}/X/a.txt", TRADE, "junk")
    return root


@pytest.fixture
def landing(spark, drop) -> Landing:
    return Landing(spark, str(drop))


def test_ingests_each_file_once_and_preserves_existing_files(landing, drop, lake):
    assert ingest_new_files(landing, lake) == 1
    initial_mtimes = get_data_file_mtimes(lake.root)
    write_landing_file(drop, f"json/{TUESDAY}/Y/50% + [é].txt", QUOTE, QUOTE)
    write_landing_file(drop, f"csv/{MONDAY}/X/a-again.txt", TRADE, "junk")
    write_landing_file(drop, f"csv/{MONDAY}/X/b.txt.uploading", TRADE)

    assert [ingest_new_files(landing, lake, files_per_load=1) for _ in range(2)] == [
        2,
        0,
    ]
    assert initial_mtimes.items() <= get_data_file_mtimes(lake.root).items()
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT, QUOTE] * 2))


@pytest.mark.parametrize(
    "step",
    [(Journal, "record", 1), (HadoopFileSystem, "publish", 1), (Journal, "record", 2)],
)
def test_interrupted_append_does_not_lose_or_duplicate_rows(landing, lake, step):
    with stopped_at(*step):
        ingest_new_files(landing, lake)
    ingest_new_files(landing, lake)
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT]))
    assert [load.trade_dates for load in lake.loads()] == [[MONDAY]]


def test_rebuild_keeps_only_selected_dates_and_reads_compressed_files(
    landing, drop, lake
):
    ingest_new_files(landing, lake)
    (drop / f"csv/{TUESDAY}/X").mkdir(parents=True)
    text = to_feed_line("csv", QUOTE) + "\r\n"
    (drop / f"csv/{TUESDAY}/X/b.txt.gz").write_bytes(gzip.compress(text.encode()))

    rebuild_lake(landing, lake, [TUESDAY])
    assert_same_rows(lake.read(), values([QUOTE]))


def test_failed_rebuild_preserves_lake_and_load_history(landing, drop, lake):
    ingest_new_files(landing, lake)
    write_landing_file(drop, f"csv/{TUESDAY}/X/b.txt", QUOTE)
    with stopped_at(EventLake, "switch_to_successor"):
        rebuild_lake(landing, lake)
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT]))

    assert [load.n_files for load in lake.loads()] == [1]
    assert (rebuild_lake(landing, lake), ingest_new_files(landing, lake)) == (2, 0)
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT, QUOTE]))


def backdate_one_month(path: Path) -> None:
    os.utime(path, (time.time() - 31 * 86_400,) * 2)


def test_ingestion_stream_reads_late_file_with_old_mtime_exactly_once(
    landing, drop, tmp_path
):
    job = create_ingestion_job(landing, str(tmp_path / "stream"))
    job.catch_up()
    write_landing_file(drop, f"csv/{MONDAY}/X/resent.txt", QUOTE)
    backdate_one_month(drop / f"csv/{MONDAY}/X/resent.txt")
    job.catch_up()
    job.catch_up()
    assert_same_rows(job.read(), values([TRADE, BAD_EVENT, QUOTE]))


def test_lake_stream_reads_file_with_old_mtime(spark, lake, tmp_path):
    lake.append(make_df(spark, [TRADE]), ["a.txt"])
    job = corrections_job(lake.stream(), str(tmp_path / "out"))
    initial_mtimes = get_data_file_mtimes(lake.root)
    job.catch_up()
    lake.append(make_df(spark, [QUOTE]), ["b.txt"])
    for path in get_data_file_mtimes(lake.root).keys() - initial_mtimes.keys():
        backdate_one_month(path)
    job.catch_up()
    assert job.read().count() == 2


def test_rebuild_rejects_non_lake_directory(spark, landing):
    with pytest.raises(ValueError, match="other than an event lake"):
        rebuild_lake(landing, EventLake(spark, landing.root))
    assert landing.read().count() == 2


def test_new_lake_is_empty(lake):
    assert lake.read().isEmpty()


def test_quarantining_one_landing_date_preserves_other_dates(landing, drop, tmp_path):
    write_landing_file(drop, f"json/{TUESDAY}/Y/b.txt", "{")
    quarantine_lines(landing.read(), str(tmp_path / "quarantine"))
    write_landing_file(drop, f"json/{TUESDAY}/Y/b.txt", "", QUOTE)
    table = quarantine_lines(landing.read([TUESDAY]), str(tmp_path / "quarantine"))

    assert_same_rows(
        table.read(),
        [
            ("csv", MONDAY, f"csv/{MONDAY}/X/a.txt", "junk", "malformed_csv"),
            ("json", TUESDAY, f"json/{TUESDAY}/Y/b.txt", "", "blank_line"),
        ],
    )


def test_quarantine_contains_exactly_the_malformed_lines(spark, odd_archive):
    quarantined_df = quarantine_bad_lines(spark, odd_archive).drop("reject_reason")
    assert_matches_sql(
        quarantined_df, odd_archive, load_sql_definition("rejected_lines")
    )


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, lake, odd_archive):
    lake.replace(read_events(spark, odd_archive).repartition(12))
    n_small_files = len(get_data_file_mtimes(lake.root))
    backup_path = compact_lake(lake)

    assert_matches_sql(lake.read(), odd_archive, "SELECT * FROM common_events")
    assert (
        len(get_data_file_mtimes(lake.root))
        < n_small_files
        == len(get_data_file_mtimes(backup_path))
    )
    for path in get_data_file_mtimes(lake.root):
        table = pq.ParquetFile(path).read(["symbol", "event_tm"])
        assert table == table.sort_by(
            [("symbol", "ascending"), ("event_tm", "ascending")],
            null_placement="at_start",
        )


def test_compaction_does_not_replace_lake_before_validation(spark, lake):
    lake.replace(make_df(spark, [TRADE, BAD_EVENT]))
    initial_mtimes = get_data_file_mtimes(lake.root)
    with stopped_at(compaction, "require_same_counts"):
        compact_lake(lake)
    assert get_data_file_mtimes(lake.root) == initial_mtimes


def test_compacting_one_date_preserves_other_partitions(landing, drop, lake):
    ingest_new_files(landing, lake)
    compact_lake(lake)
    initial_mtimes = get_data_file_mtimes(lake.root)
    write_landing_file(drop, f"csv/{TUESDAY}/X/b.txt", QUOTE)
    ingest_new_files(landing, lake)
    assert_same_rows(lake.read_loads(lake.loads()[1:]), values([QUOTE]))

    backup_path = compact_lake(lake, [TUESDAY])
    assert len(get_data_file_mtimes(backup_path)) == 1
    assert initial_mtimes.items() < get_data_file_mtimes(lake.root).items()
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT, QUOTE]))
    assert_same_rows(lake.read_loads(lake.loads()[1:]), values([QUOTE]))


@pytest.mark.parametrize("rename_nb", [3, 5, 6])
def test_ingestion_completes_an_interrupted_compaction(landing, drop, lake, rename_nb):
    ingest_new_files(landing, lake)
    with stopped_at(HadoopFileSystem, "rename", rename_nb):
        compact_lake(lake)
    with pytest.raises(RuntimeError, match="incomplete"):
        lake.read()
    write_landing_file(drop, f"csv/{TUESDAY}/X/b.txt", QUOTE)

    assert ingest_new_files(landing, lake) == 1
    assert_same_rows(lake.read(), values([TRADE, BAD_EVENT, QUOTE]))
    assert Path(lake.root, f"trade_dt={TUESDAY}", "partition=Q").is_dir()
