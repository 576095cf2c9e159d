"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.compare import table_to_rows
from tests.market import MONDAY, TUESDAY, make_df, make_quote
from tickloom.audits.sketches import (
    estimate_busiest_symbols,
    estimate_distinct_records,
    save_record_sketches,
    estimate_spread_quantiles,
)


def make_sequenced_quotes(spark, first_seq_nb: int, last_seq_nb: int, **quote_kwargs):
    seq_nb = F.explode(F.sequence(F.lit(first_seq_nb).cast("long"), F.lit(last_seq_nb)))
    template_df = make_df(spark, [make_quote("10:00", **quote_kwargs)])
    return template_df.withColumn("event_seq_nb", seq_nb).repartition(4)


def test_spread_quantiles_have_low_rank_error_and_ignore_invalid_quotes(spark):
    n, seq_nb = 60_000, F.col("event_seq_nb")
    valid_df = make_sequenced_quotes(spark, 1, n).withColumn(
        "ask_pr", 10 + (seq_nb / n) ** 3
    )
    invalid_quotes = [
        make_quote("10:00", bid, 11.0) for bid in (None, 0.0, 12.0, math.nan, -math.inf)
    ]
    [row] = estimate_spread_quantiles(
        valid_df.unionByName(make_df(spark, invalid_quotes))
    ).collect()

    spreads = (np.arange(1, n + 1) / n) ** 3
    spreads_bps = 10_000 * spreads / (10 + spreads / 2)
    ranks = np.searchsorted(spreads_bps, [row.p50_bps, row.p90_bps, row.p99_bps]) / n
    assert row.n_quotes == n
    assert np.allclose(ranks, [0.5, 0.9, 0.99], rtol=0, atol=0.001)


def test_finds_busiest_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    seq_nb = F.col("event_seq_nb")
    symbol = (
        F.when(seq_nb % 100 < 33, "HOT")
        .when(seq_nb % 100 < 35, "")
        .when(seq_nb % 100 < 36, "hot")
        .otherwise(seq_nb.cast("string"))
    )
    quotes_df = make_sequenced_quotes(spark, 1, 50_000).withColumn("symbol", symbol)
    exact_counts = Counter(
        name for (name,) in table_to_rows(quotes_df.select("symbol"))
    )

    estimates = estimate_busiest_symbols(quotes_df).collect()
    assert {row.symbol for row in estimates} == {"HOT", ""}
    for row in estimates:
        assert row.total_quotes == 50_000
        assert (
            abs(row.est_quotes - exact_counts[row.symbol]) <= 0.002 * row.total_quotes
        )


def test_record_corrected_on_later_day_counts_once_in_cumulative_estimate(
    spark, tmp_path
):
    monday_df = make_sequenced_quotes(spark, 1, 40_000)
    null_symbol_df = make_sequenced_quotes(spark, 1, 5_000, symbol=None)
    save_record_sketches(
        monday_df.union(monday_df).union(null_symbol_df), str(tmp_path)
    )
    next_day_arrival = F.col("arrival_tm") + F.lit(TUESDAY - MONDAY)
    tuesday_df = make_sequenced_quotes(spark, 30_001, 60_000).withColumn(
        "arrival_tm", next_day_arrival
    )
    sketches = save_record_sketches(tuesday_df, str(tmp_path))

    rows = sorted(table_to_rows(estimate_distinct_records(sketches.read())))
    assert [row[:3] for row in rows] == [("X", MONDAY, 80_000), ("X", TUESDAY, 30_000)]
    assert np.allclose(
        [row[3:] for row in rows], [(40_000, 40_000), (30_000, 60_000)], rtol=0.03
    )
