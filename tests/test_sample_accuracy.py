"""Check that each model matches or beats its baseline, within tolerance, on the sample archive."""

import math

import numpy as np
import pytest

from tests.compare import compute_roc_auc, run_duckdb_query
from tickloom.definitions import load_sql_definition
from tickloom.models import queries
from tickloom.schemas import IDENTITY_COLUMNS


@pytest.fixture
def archive(data_folder) -> str:
    return str(data_folder / "sf0.01")


def test_quote_move_auc_meets_size_ratio_baseline(spark, archive):
    scored = queries.next_quote_move_model(spark, archive).toArrow().to_pandas()
    scored = scored.merge(
        run_duckdb_query(archive, "FROM eod_quotes").to_pandas(),
        on=list(IDENTITY_COLUMNS),
    )
    baseline_auc = compute_roc_auc(scored.moved_up, scored.bid_size / scored.ask_size)
    true_class_probability = scored.up_probability.where(
        scored.moved_up, 1 - scored.up_probability
    )

    assert compute_roc_auc(scored.moved_up, scored.up_probability) > baseline_auc - 0.01
    assert -np.log(true_class_probability).mean() < math.log(2)


def test_correction_risk_auc_meets_per_exchange_baseline(spark, archive):
    scored = queries.correction_risk_model(spark, archive).toArrow().to_pandas()
    versions = run_duckdb_query(
        archive, load_sql_definition("lake_versions")
    ).to_pandas()
    history = versions[versions.trade_dt < versions.trade_dt.max()]
    is_superseded = (
        history.groupby(["rec_type", *IDENTITY_COLUMNS]).arrival_tm.nunique() > 1
    )
    correction_rates = scored.exchange.map(
        is_superseded.groupby("exchange").mean()
    ).fillna(0)

    baseline_auc = compute_roc_auc(scored.superseded, correction_rates)
    assert compute_roc_auc(scored.superseded, scored.risk) > baseline_auc - 0.02


def test_activity_forecast_mae_does_not_exceed_mean_baseline(spark, archive):
    forecasts = queries.trade_activity_forecast(spark, archive).toArrow().to_pandas()
    abs_errors = (
        forecasts[["predicted_trades", "baseline_trades"]]
        .sub(forecasts.actual_trades, axis=0)
        .abs()
    )
    assert abs_errors.predicted_trades.mean() <= abs_errors.baseline_trades.mean()


def test_volatility_forecast_mae_beats_previous_day_baseline(spark, archive):
    forecasts = queries.volatility_backtest(spark, archive).toArrow().to_pandas()
    assert forecasts.forecast_error.abs().mean() < forecasts.baseline_error.abs().mean()


def test_liquidity_tiers_converge_with_inertia_no_worse_than_quartiles(spark, archive):
    symbols = queries.symbol_liquidity_tiers(spark, archive).toArrow().to_pandas()
    symbols = symbols.sort_values(["n_quotes", "symbol"])
    log_features = np.log(symbols[["n_quotes", "avg_spread_bps"]].to_numpy())
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    tiers = [scaled_features[symbols.tier == tier] for tier in (1, 2, 3, 4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in tiers])
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)

    def compute_inertia(clusters: list[np.ndarray]) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert (np.diff(centroids[:, 0]) < 0).all()
    assert (
        distances[range(len(symbols)), symbols.tier - 1] < distances.min(axis=1) + 0.01
    ).all()
    assert compute_inertia(tiers) <= compute_inertia(np.array_split(scaled_features, 4))
