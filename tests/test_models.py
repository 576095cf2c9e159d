"""Tests that models recover known signals in synthetic data and generalize to a holdout day."""

import json
import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    compute_roc_auc,
    assert_same_rows,
    table_to_rows,
    run_duckdb_query,
)
from tests.market import (
    FRIDAY,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    make_df,
    make_quote,
    make_trade,
)
from tickloom.definitions import load_sql_definition
from tickloom.functions.clock import FIVE_MINUTES, HALF_HOUR, MINUTE, SECOND
from tickloom.models.activity_forecast import forecast_activity
from tickloom.models.anomalies import score_anomalies
from tickloom.models.correction_risk import predict_corrections
from tickloom.models.garch import backtest_volatility, forecast_volatility
from tickloom.models.liquidity_tiers import (
    TierModel,
    build_liquidity_profiles,
    assign_liquidity_tiers,
)
from tickloom.models.price_discovery import compute_discovery_shares
from tickloom.models.queries import market_factor_loadings
from tickloom.models.quote_moves import predict_quote_moves, build_quote_examples
from tickloom.operators.versions import select_loadable_versions

EDGE_CASE_QUOTES = [
    make_quote("12:00:00.5", bid, ask, number=-seq_nb, day=day)
    for seq_nb, (bid, ask) in enumerate(
        [(None, 9.0), (0.0, 9.0), (9.0, 8.0), (1.0, math.nan)], 1
    )
    for day in (MONDAY, TUESDAY)
]


@pytest.fixture
def rng() -> np.random.Generator:
    return np.random.default_rng(0)


def with_time_after_open(record: dict, elapsed: timedelta) -> dict:
    return {**record, "event_tm": at("09:30", record["trade_dt"]) + elapsed}


def make_quote_from_mid(mid: float, elapsed: timedelta, **fields) -> dict:
    return with_time_after_open(
        make_quote("00:00", mid * 0.9995, mid * 1.0005, **fields), elapsed
    )


def read_quality_report(model_dir: Path) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def test_factor_loadings_match_full_eigendecomposition(spark, odd_archive):
    returns = run_duckdb_query(
        odd_archive, load_sql_definition("return_series")
    ).to_pandas()
    series = returns.pivot(
        index=["trade_dt", "period_start"], columns="symbol", values="value"
    )
    eigenvalues, eigenvectors = np.linalg.eigh(series.corr())
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    variance_ratio = float(eigenvalues[-1] / len(loadings))
    expected = [
        (symbol, float(x), variance_ratio)
        for symbol, x in zip(series.columns, loadings)
    ]
    assert_same_rows(market_factor_loadings(spark, odd_archive), expected, abs_tol=1e-8)


def test_quote_move_model_learns_size_imbalance(spark, rng, tmp_path):
    quotes = [*EDGE_CASE_QUOTES, make_quote("09:00", sizes=(2**31 - 1, 1))]
    mid = 100.0
    for day in (MONDAY, TUESDAY):
        for step in range(1_500):
            bid_size, ask_size = map(int, rng.integers(1, 2_000, 2))
            quotes.append(
                make_quote_from_mid(
                    mid, step * SECOND, sizes=(bid_size, ask_size), day=day
                )
            )
            mid += 0.01 if rng.random() < bid_size / (bid_size + ask_size) else -0.01

    scored = (
        predict_quote_moves(make_df(spark, quotes), TUESDAY, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    model, baseline = (
        read_quality_report(tmp_path)[name] for name in ("model", "baseline")
    )
    assert len(scored) == model["n_examples"] == 1_499
    assert model["auc"] == pytest.approx(
        compute_roc_auc(scored.moved_up, scored.up_probability)
    )
    assert model["auc"] > baseline["auc"] - 0.01 > 0.7
    assert model["log_loss"] < baseline["log_loss"] + 0.01 < math.log(2)


def test_quote_features_do_not_leak_future_data(spark):
    def build_features(next_mid: float) -> list[tuple]:
        quotes = [
            make_quote_from_mid(mid, n * SECOND)
            for n, mid in enumerate([10.0, 11.0, next_mid])
        ]
        return table_to_rows(
            build_quote_examples(make_df(spark, quotes)).drop("moved_up")
        )

    assert_same_rows(build_features(5.0), build_features(20.0))


def test_correction_risk_model_beats_per_exchange_baseline(spark, rng, tmp_path):
    events = [make_trade("10:00", 1.0, symbol=None, day=TUESDAY)]
    for seq_nb in range(3_000):
        exchange = str(rng.choice(["X", ""]))
        event_time = str(rng.choice(["15:00", "16:30"]))
        key_fields = {
            "day": (MONDAY, TUESDAY)[seq_nb % 2],
            "exchange": exchange,
            "number": seq_nb,
        }
        events += [make_trade(event_time, None, **key_fields)] * 2
        if rng.random() < 0.03 + 0.1 * (exchange == "") + 0.3 * (event_time == "16:30"):
            events.append(make_trade(event_time, 1.0, arrived="23:00", **key_fields))
    events.append(make_trade("10:00", 1.0, exchange="NEW", day=TUESDAY))

    versions_df = select_loadable_versions(make_df(spark, events))
    scored = (
        predict_corrections(versions_df, TUESDAY, str(tmp_path)).toArrow().to_pandas()
    )
    model, baseline = (
        read_quality_report(tmp_path)[name] for name in ("model", "baseline")
    )
    assert len(scored) == 1_501 and scored.risk.between(0, 1).all()
    assert model["auc"] == pytest.approx(
        compute_roc_auc(scored.superseded, scored.risk)
    )
    # A perfect AUC would mean that the later correction has leaked into the features.
    assert baseline["auc"] + 0.1 < model["auc"] < 0.85


def test_activity_forecast_beats_mean_baseline_without_holdout_leakage(
    spark, rng, tmp_path
):
    trades = [
        make_trade("08:00", None, symbol="EARLY"),
        make_trade("10:00", 1.0, symbol="NEW", day=TUESDAY),
    ]
    for day in (FRIDAY, MONDAY, TUESDAY):
        for symbol in range(40):
            for slot in range(13):
                record = make_trade("00:00", 1.0, symbol=str(symbol), day=day)
                count = rng.poisson((1 + symbol % 3) * (1 + abs(slot - 6) / 3))
                trades += [with_time_after_open(record, slot * HALF_HOUR)] * count
    trades_df = make_df(spark, trades)

    forecast_df = forecast_activity(trades_df, str(tmp_path))
    errors = {
        name: x["mean_absolute_error"]
        for name, x in read_quality_report(tmp_path).items()
    }
    assert forecast_df.count() == 41 * 13
    assert errors["model"] < 0.95 * errors["baseline"]

    no_holdout_df = forecast_activity(
        trades_df.where(F.col("trade_dt") < TUESDAY), f"{tmp_path}/blind", TUESDAY
    )
    assert_same_rows(
        no_holdout_df.drop("actual_trades"),
        table_to_rows(forecast_df.drop("actual_trades")),
    )


def test_tier_model_recovers_imbalanced_clusters_and_assigns_new_symbol(
    spark, rng, tmp_path
):
    def make_tier_quotes(tier: int, symbol: str) -> list[dict]:
        spread = 0.01 * 4**tier * rng.uniform(0.9, 1.1)
        count = int(3 ** (4 - tier) * rng.uniform(11, 13))
        return [make_quote("10:00", 100.0, 100.0 + spread, symbol=symbol)] * count

    expected_tiers = {
        f"{tier}-{n}": tier for tier in (1, 2, 3, 4) for n in range(3 + tier)
    }
    quotes = [
        row
        for symbol, tier in expected_tiers.items()
        for row in make_tier_quotes(tier, symbol)
    ]
    tiers_df = assign_liquidity_tiers(
        make_df(spark, quotes + EDGE_CASE_QUOTES * 5), str(tmp_path)
    )
    assert dict(table_to_rows(tiers_df.select("symbol", "tier"))) == expected_tiers

    new_profile_df = build_liquidity_profiles(
        make_df(spark, make_tier_quotes(3, "NEW"))
    )
    assert TierModel.load(spark, str(tmp_path)).assign(new_profile_df).first().tier == 3


def test_symbols_with_identical_profiles_share_one_tier(spark, tmp_path):
    quotes = [make_quote("10:00", symbol=symbol) for symbol in "ABCDE"] * 10
    assert {
        row.tier
        for row in assign_liquidity_tiers(
            make_df(spark, quotes), str(tmp_path)
        ).collect()
    } == {1}


def test_garch_detects_volatility_clustering_only_when_present(spark, rng):
    quotes = list(EDGE_CASE_QUOTES)
    variance = 1.0
    mids = dict.fromkeys(("WILD", "STEADY", "FLAT"), 100.0)
    for day in (MONDAY + timedelta(days=n) for n in range(50)):
        for period in range(79):
            shock = math.sqrt(variance) * rng.normal()
            variance = 0.05 + 0.14 * shock**2 + 0.81 * variance
            mids["WILD"] *= math.exp(0.001 * shock)
            mids["STEADY"] *= math.exp(0.001 * rng.normal())
            for symbol, mid in mids.items():
                quotes.append(
                    make_quote_from_mid(
                        mid, period * FIVE_MINUTES, symbol=symbol, day=day
                    )
                )

    zero_vol, constant_vol, clustered_vol = sorted(
        forecast_volatility(make_df(spark, quotes)).collect()
    )
    assert (clustered_vol.alpha, clustered_vol.beta) == pytest.approx(
        (0.14, 0.81), abs=0.06
    )
    assert constant_vol.alpha < 0.03
    assert constant_vol.forecast_vol == pytest.approx(0.001 * math.sqrt(78), rel=0.05)
    assert zero_vol.forecast_vol == 0


def test_volatility_forecast_fully_reflects_persistent_price_jump(spark):
    log_mids = [0.001 * (period % 2) + 0.15 * (period > 40) for period in range(79)]
    quotes = [
        make_quote_from_mid(math.exp(log_mid), n * FIVE_MINUTES)
        for n, log_mid in enumerate(log_mids)
    ]
    [forecast] = forecast_volatility(make_df(spark, quotes)).collect()
    assert forecast.forecast_vol == pytest.approx(
        np.linalg.norm(np.diff(log_mids)), rel=0.1
    )


def test_discovery_share_includes_persistent_jump_and_excludes_spike(spark):
    mids = [("A", 100), ("A", 101), ("B", 140), ("A", 140), ("A", 1400), ("B", 140)]
    quotes = [
        make_quote_from_mid(mid, n * SECOND, exchange=name)
        for n, (name, mid) in enumerate(mids)
    ]
    shares_df = compute_discovery_shares(make_df(spark, quotes))
    expected_share_a = math.log(1.01) / math.log(1.4)
    assert_same_rows(
        shares_df.select("exchange", "discovery_share", "n_bad_ticks"),
        [("A", expected_share_a, 1), ("B", 1 - expected_share_a, 0)],
    )


def test_backtest_excludes_holdout_day_from_forecast(spark):
    quotes = EDGE_CASE_QUOTES + [
        make_quote(time, symbol="NEW", day=TUESDAY) for time in ("10:00", "11:00")
    ]
    for day, step in {MONDAY: 0.01, TUESDAY: 0.04}.items():
        for period in range(17):
            mid = math.exp(step * (period % 2))
            quotes.append(make_quote_from_mid(mid, period * FIVE_MINUTES, day=day))
    expected = [("AAA", 16, 0.16, 0.04, 0.04, math.log(0.25), math.log(0.25))]
    assert_same_rows(backtest_volatility(make_df(spark, quotes), TUESDAY), expected)


def test_first_exchange_to_move_leads_price_discovery_despite_fewer_quotes(spark, rng):
    quotes = [*EDGE_CASE_QUOTES, make_quote("10:00", symbol="STILL")]
    for step, mid in enumerate(100 + rng.normal(0, 0.1, 300).cumsum()):
        for lag, exchange in enumerate(["FAST", "SLOW", "SLOW", "SLOW"]):
            quotes.append(
                make_quote_from_mid(
                    mid, step * MINUTE + lag * SECOND, exchange=exchange
                )
            )

    shares_df = compute_discovery_shares(make_df(spark, quotes))
    assert_same_rows(
        shares_df.select("exchange", "quote_share", "discovery_share", "leader_rank"),
        [("FAST", 0.25, 1.0, 1), ("SLOW", 0.75, 0.0, 2), ("X", 1.0, 1.0, 1)],
    )


def test_injected_anomalies_score_high_and_opening_volume_scores_low(spark, rng):
    trades = [make_trade("12:00", math.inf)]
    quotes = list(EDGE_CASE_QUOTES)
    for day in (FRIDAY, MONDAY, TUESDAY, WEDNESDAY):
        for slot in range(13):
            for _ in range(int(rng.integers(18, 22)) * (8 if slot == 0 else 1)):
                mid = rng.uniform(99.9, 100.1)
                quotes.append(make_quote_from_mid(mid, slot * HALF_HOUR, day=day))
                trades.append(
                    with_time_after_open(
                        make_trade("00:00", mid, day=day), slot * HALF_HOUR
                    )
                )
    quotes += [make_quote_from_mid(100.0, 4 * HALF_HOUR)] * 600
    trades.append(make_trade("14:10", 130.0, day=TUESDAY))

    scores = score_anomalies(make_df(spark, trades), make_df(spark, quotes)).collect()
    *inliers, second_highest, highest = sorted(
        scores, key=lambda row: row.anomaly_score
    )
    top_features = {
        row.period_start: row.top_feature for row in (highest, second_highest)
    }
    assert top_features[at("14:00", TUESDAY)] == "price_range"
    assert top_features[at("11:30")] in ("quoting", "quotes_per_trade")
    assert inliers[-1].anomaly_score < 1 < 3 < second_highest.anomaly_score
