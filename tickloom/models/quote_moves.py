"""Predict whether an exchange's next quote for a symbol will be higher or lower."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import calendar_day
from tickloom.functions.prices import is_firm, thresholded_sign
from tickloom.models.classifier import Classifier, report_metrics
from tickloom.operators.ordered import next_value, previous_non_null, scan
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import IDENTITY_COLUMNS, VENUE_DAY_KEY, VENUE_ORDER

QUOTE_MOVE_CLASSIFIER = Classifier(
    "moved_up", ("size_lean", "size_imbalance", "last_move"), "up_probability"
)

# Clip the bid/ask size log ratio to this magnitude so that outliers cannot dominate the fit.
_MAX_LEAN = 4.0

# Round the log ratio to this step, which leaves a few thousand distinct training examples.
_LEAN_STEP = 0.01


def build_quote_examples(quotes: DataFrame) -> DataFrame:
    """Build labels and point-in-time features for firm quotes followed by a mid-price change."""
    price_level = F.col("bid_pr") + F.col("ask_pr")
    adjacent_levels = {
        "last_level": previous_non_null(price_level),
        "next_level": next_value(price_level),
    }
    next_move = thresholded_sign(F.col("next_level") - price_level)
    log_ratio = (
        F.rint(F.log(F.col("bid_size") / F.col("ask_size")) / _LEAN_STEP) * _LEAN_STEP
    )
    clipped_log_ratio = F.greatest(
        F.lit(-_MAX_LEAN), F.least(F.lit(_MAX_LEAN), log_ratio)
    )
    bid_share = F.col("bid_size") / (
        F.col("bid_size").cast("double") + F.col("ask_size")
    )
    return (
        scan(quotes.where(is_firm()), VENUE_DAY_KEY, VENUE_ORDER, **adjacent_levels)
        .where(next_move.isNotNull())
        .select(
            *IDENTITY_COLUMNS,
            (next_move > 0).alias("moved_up"),
            clipped_log_ratio.alias("size_lean"),
            F.tanh(clipped_log_ratio / 2).alias("size_imbalance"),
            F.zeroifnull(thresholded_sign(price_level - F.col("last_level"))).alias(
                "last_move"
            ),
            bid_share.alias("bid_share"),
        )
    )


def predict_quote_moves(
    quotes: DataFrame, day: date | None, model_dir: str
) -> DataFrame:
    """Train on dates before ``day`` and score ``day``, using bid size share as the baseline."""
    train_df = build_quote_examples(quotes.where(F.col("trade_dt") < calendar_day(day)))
    QUOTE_MOVE_CLASSIFIER.train(train_df, model_dir)
    holdout_df = build_quote_examples(
        quotes.where(F.col("trade_dt") == calendar_day(day))
    )
    scored_df = checkpoint(QUOTE_MOVE_CLASSIFIER.score(holdout_df, model_dir))
    report_metrics(
        quotes.sparkSession,
        model_dir,
        QUOTE_MOVE_CLASSIFIER.quality(scored_df, "bid_share"),
    )
    return scored_df.select(*IDENTITY_COLUMNS, "moved_up", "up_probability")
