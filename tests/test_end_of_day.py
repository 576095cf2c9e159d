"""Tests for end-of-day loads, resumable backfills and merges into the trade and quote tables."""

import re

import pytest

from tests.compare import assert_same_rows, get_query_plan
from tests.faults import stopped_at
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    get_partition_file_mtimes,
    make_df,
    make_quote,
    make_trade,
    values,
)
from tickloom.plans import end_of_day
from tickloom.plans.end_of_day import EndOfDayBackfill, load_end_of_day
from tickloom.plans.merge import merge_versions
from tickloom.runtime.files import HadoopFileSystem
from tickloom.schemas import RECORD_SCHEMA, TRADE_SCHEMA
from tickloom.sources import store as store_module
from tickloom.sources.store import DatePartitionedTable, MarketStore

UNCHANGED_TRADES = [
    make_trade("10:00", 1.0, day=FRIDAY),
    make_trade("10:00", 2.0, number=2),
]
KEPT = make_trade("10:00", 3.0, number=3)
REPLACED = make_trade("10:00", 4.0, number=4)
STALE_TRADE = make_trade("10:00", 30.0, number=3, arrived="11:00")
ACCEPTED_TRADES = [
    make_trade("10:00", None, number=4, arrived="18:00"),
    make_trade("10:00", 5.0, number=5),
    make_trade("10:00", 6.0, day=TUESDAY),
]


def make_table_and_updates(spark, folder) -> tuple:
    table = MarketStore(spark, str(folder)).trades
    table.replace_dates(make_df(spark, [*UNCHANGED_TRADES, KEPT, REPLACED]))
    return table, make_df(spark, [STALE_TRADE, *ACCEPTED_TRADES, *ACCEPTED_TRADES])


def test_reloading_a_date_overwrites_only_its_partition(spark, lake, store):
    friday_records = [
        make_trade("10:00", 1.0, day=FRIDAY),
        make_quote("10:00", day=FRIDAY),
    ]
    lake.replace(make_df(spark, [*friday_records, make_trade("10:00", 2.0)]))
    load_end_of_day(lake, store)
    friday_mtimes = get_partition_file_mtimes(store.trades, FRIDAY)

    correction = make_trade("10:00", 3.0, arrived="18:00")
    lake.append(make_df(spark, [correction]), ["late.txt"])
    load_end_of_day(lake, store, [MONDAY])

    assert get_partition_file_mtimes(store.trades, FRIDAY) == friday_mtimes
    assert_same_rows(
        store.records(), values([*friday_records, correction], RECORD_SCHEMA)
    )


@pytest.mark.parametrize(
    "load", [load_end_of_day, lambda *args: EndOfDayBackfill(*args).run()]
)
def test_late_rows_preserve_other_records_in_existing_partition(
    spark, lake, store, load
):
    store.trades.replace_dates(make_df(spark, [*UNCHANGED_TRADES, KEPT, REPLACED]))
    lake.replace(make_df(spark, [STALE_TRADE, *ACCEPTED_TRADES]))
    load(lake, store)
    assert_same_rows(
        store.trades.read(),
        values([*UNCHANGED_TRADES, KEPT, *ACCEPTED_TRADES], TRADE_SCHEMA),
    )


def test_rebuild_from_lake_requires_explicit_dates(spark, lake, store):
    store.trades.replace_dates(make_df(spark, [*UNCHANGED_TRADES, KEPT]))
    lake.replace(make_df(spark, [STALE_TRADE]))
    with pytest.raises(ValueError, match="name the dates"):
        load_end_of_day(lake, store, replace=True)
    load_end_of_day(lake, store, [MONDAY], replace=True)
    assert_same_rows(
        store.trades.read(), values([UNCHANGED_TRADES[0], STALE_TRADE], TRADE_SCHEMA)
    )


def test_backfill_uses_partition_pruning_for_each_date(spark, lake, store, monkeypatch):
    lake.replace(make_df(spark, UNCHANGED_TRADES))
    plans = []
    monkeypatch.setattr(
        end_of_day,
        "load_end_of_day",
        lambda source, _, days: plans.append(get_query_plan(source.read(days))),
    )
    EndOfDayBackfill(lake, store).run()
    assert plans and all(
        re.search(r"PartitionFilters: \[.*trade_dt", plan) for plan in plans
    )


def test_unpartitioned_table_raises_instead_of_reading_as_empty(spark, store):
    make_df(spark, UNCHANGED_TRADES, TRADE_SCHEMA).write.parquet(store.trades.path)
    with pytest.raises(ValueError, match="folders by trade_dt"):
        store.trades.read()


def test_backfill_resumes_partial_date_and_skips_completed_dates(spark, lake, store):
    quotes = [make_quote("10:00", day=day) for day in (FRIDAY, MONDAY, TUESDAY)]
    lake.replace(make_df(spark, (UNCHANGED_TRADES + quotes) * 2))
    with stopped_at(end_of_day, "load_table", call_nb=4):
        EndOfDayBackfill(lake, store).run()
    friday_mtimes = get_partition_file_mtimes(store.quotes, FRIDAY)

    resumed_backfill = EndOfDayBackfill(lake, store)
    assert resumed_backfill.run() == [MONDAY, TUESDAY]
    assert get_partition_file_mtimes(store.quotes, FRIDAY) == friday_mtimes
    assert_same_rows(
        resumed_backfill.report(),
        [
            (FRIDAY, 1, "success", 1, 1),
            (MONDAY, 2, "success", 1, 1),
            (TUESDAY, 2, "success", 0, 1),
        ],
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(any_spark, tmp_path):
    table, updates_df = make_table_and_updates(any_spark, tmp_path)
    friday_mtimes = get_partition_file_mtimes(table, FRIDAY)
    for _ in range(2):
        assert merge_versions(updates_df, table) == [MONDAY, TUESDAY]
        assert_same_rows(
            table.read(),
            values([*UNCHANGED_TRADES, KEPT, *ACCEPTED_TRADES], TRADE_SCHEMA),
        )
    assert get_partition_file_mtimes(table, FRIDAY) == friday_mtimes


def test_merge_rewrites_only_affected_file_in_a_single_write(spark, store, monkeypatch):
    table = store.trades
    records = [make_trade("10:00", 1.0, number=seq_nb) for seq_nb in range(40)]
    table.replace_dates(make_df(spark, records).repartition(8), n_dates=1)
    mtimes_before = get_partition_file_mtimes(table, MONDAY)
    writes = []
    original_write = DatePartitionedTable._write
    monkeypatch.setattr(
        DatePartitionedTable,
        "_write",
        lambda *args: writes.append(original_write(*args)),
    )
    updates = [
        make_trade("10:00", 2.0, number=0, arrived="18:00"),
        make_trade("11:00", 3.0, number=40),
    ]
    merge_versions(make_df(spark, updates), table)

    assert (
        len(mtimes_before.items() - get_partition_file_mtimes(table, MONDAY).items())
        == len(writes)
        == 1
    )
    assert_same_rows(table.read(), values(records[1:] + updates, TRADE_SCHEMA))


def test_merge_compacts_small_files_above_threshold(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_SMALL_FILES", 7)
    table = store.trades
    records = [make_trade("10:00", 1.0, number=seq_nb) for seq_nb in range(40)]
    table.replace_dates(make_df(spark, records[1:]).repartition(8), n_dates=1)
    merge_versions(make_df(spark, records[:1]), table)
    assert len(get_partition_file_mtimes(table, MONDAY)) < 5
    assert_same_rows(table.read(), values(records, TRADE_SCHEMA))


@pytest.mark.parametrize(
    "step",
    [
        (HadoopFileSystem, "write_text", 1),
        (HadoopFileSystem, "rename", 2),
        (HadoopFileSystem, "rename", 4),
    ],
)
def test_rerun_completes_interrupted_merge(spark, tmp_path, step):
    table, updates_df = make_table_and_updates(spark, tmp_path)
    with stopped_at(*step):
        merge_versions(updates_df, table)
    merge_versions(updates_df, table)
    assert_same_rows(
        table.read(), values([*UNCHANGED_TRADES, KEPT, *ACCEPTED_TRADES], TRADE_SCHEMA)
    )


def test_rerun_recovers_existing_rows_after_partial_partition_overwrite(
    spark, tmp_path
):
    table, updates_df = make_table_and_updates(spark, tmp_path)
    with stopped_at(DatePartitionedTable, "_apply"):
        merge_versions(updates_df, table)
    for path in get_partition_file_mtimes(table, MONDAY):
        path.unlink()

    merge_versions(updates_df, table)
    assert_same_rows(
        table.read(), values([*UNCHANGED_TRADES, KEPT, *ACCEPTED_TRADES], TRADE_SCHEMA)
    )
