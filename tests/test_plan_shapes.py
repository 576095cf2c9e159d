"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan, table_to_rows
from tests.market import make_df, make_quote, make_trade
from tickloom.audits.numbering import get_sequence_ranges
from tickloom.catalog import QUERIES
from tickloom.operators.joins import broadcast_if_small
from tickloom.plans.enrichment import with_trade_context
from tickloom.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
from tickloom.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, MIN_SLICE_ROWS
from tickloom.sources.archive import read_records

EXPECTED_SHUFFLES = {
    "ingest_csv_feed": 0,
    "ingest_json_feed": 0,
    "records_as_known_at": 1,
    "trade_moving_average": 1,
    "prior_day_close": 1,
    "enriched_quotes": 2,
    "consolidated_best_quotes": 1,
    "locked_crossed_periods": 1,
    "trade_direction": 1,
    "trade_throughs": 1,
    "quotes_around_trades": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_runs_in_jvm_with_expected_shuffle_count(spark, odd_archive, name):
    plan = get_query_plan(QUERIES[name](spark, odd_archive))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize("n_symbols", [200, 800])
def test_enrichment_scales_partitions_with_row_count_without_extra_shuffles(
    spark, n_symbols
):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, "50")
    symbols = [f"S{i}" for i in range(n_symbols)]
    quotes_df = make_df(
        session, [make_quote("10:30", symbol=symbol) for symbol in symbols]
    )
    trades_df = make_df(
        session, [make_trade("10:00", 5.0, symbol=symbol) for symbol in symbols]
    )

    results = with_trade_context(
        quotes_df.select(*QUOTE_SCHEMA.names), trades_df.select(*TRADE_SCHEMA.names)
    )
    for n_shuffles, df in enumerate(results, start=1):
        assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(df))) == n_shuffles
        partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
            F.count(df.columns[-1])
        )
        partition_sizes = [n_rows for _, n_rows in partition_counts_df.collect()]
        assert sum(partition_sizes) == n_symbols and max(partition_sizes) <= 50


def test_skewed_symbols_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, "500")
    session.conf.set(MIN_SLICE_ROWS.key, "200")
    symbols = ["HOT"] * 3_000 + [f"S{i}" for i in range(135)] * 200
    quotes = [
        make_quote("10:30", symbol=symbol, number=seq_nb)
        for seq_nb, symbol in enumerate(symbols)
    ]
    trades = [
        make_trade("10:00", 5.0, symbol=symbol) for symbol in sorted(set(symbols))
    ]

    _, enriched_df = with_trade_context(
        make_df(session, quotes, QUOTE_SCHEMA), make_df(session, trades, TRADE_SCHEMA)
    )
    partition_counts_df = enriched_df.groupBy(F.spark_partition_id()).agg(
        F.count("last_trade_pr")
    )
    partition_sizes = [n_rows for _, n_rows in partition_counts_df.collect()]
    assert sum(partition_sizes) == len(quotes) and max(partition_sizes) <= 2 * 500


@pytest.mark.parametrize(
    "name", ["enriched_quotes", "quotes_around_trades", "trade_direction"]
)
def test_slicing_groups_across_partitions_preserves_results(spark, odd_archive, name):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, "100")
    session.conf.set(MIN_SLICE_ROWS.key, "2")
    expected = table_to_rows(QUERIES[name](spark, odd_archive))
    assert_same_rows(QUERIES[name](session, odd_archive), expected)


def test_join_splits_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    # Scale Spark's size thresholds down to match the test data.
    for key, value in {
        MAX_BROADCAST_BYTES.key: "0",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(key, value)
    symbol = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    skewed_df = session.range(0, 300_000, numPartitions=8).withColumn("symbol", symbol)
    lookup_df = skewed_df.groupBy("symbol").agg(F.max("id").alias("last_id"))

    joined_df = skewed_df.join(broadcast_if_small(lookup_df), "symbol", "left")
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("id"), F.max("last_id")
    )
    assert max(n_rows for _, n_rows, *_ in partition_stats_df.collect()) < 300_000 / 10


def test_record_lookup_uses_predicate_pushdown(spark, odd_archive):
    plan = get_query_plan(
        QUERIES["inspect_record_versions"](spark, odd_archive, symbol="HOT")
    )
    scans = re.findall("PushedFilters: .*", plan)
    assert scans and all("EqualTo(symbol,HOT)" in scan for scan in scans)


def test_scans_prune_unused_columns(spark, odd_archive):
    scans = re.findall(
        "ReadSchema: .*",
        get_query_plan(get_sequence_ranges(read_records(spark, odd_archive))),
    )
    assert scans and not any("_pr" in scan or "arrival_tm" in scan for scan in scans)
