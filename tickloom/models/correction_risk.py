"""Predict which new records will be superseded, so that they can be treated as provisional."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SESSION_CLOSE,
    SESSION_OPEN,
    calendar_day,
    timestamp_at_offset,
)
from tickloom.models.classifier import Classifier, report_metrics
from tickloom.operators.joins import broadcast_if_small
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import RECORD_KEY

CORRECTION_RISK_CLASSIFIER = Classifier(
    "superseded", ("exchange", "rec_type", "outside_session", "arrived_late"), "risk"
)

# Exchanges send a file at least this often, so a record that took longer missed its scheduled file.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=3)


def build_record_examples(versions: DataFrame) -> DataFrame:
    """Build one example per record: a ``superseded`` label and first-delivery features only."""
    first_arrival = F.min("arrival_tm")
    in_session = F.col("event_tm").between(
        timestamp_at_offset("trade_dt", SESSION_OPEN),
        timestamp_at_offset("trade_dt", SESSION_CLOSE),
    )
    return versions.groupBy(*RECORD_KEY).agg(
        (F.max("arrival_tm") > first_arrival).alias("superseded"),
        (~in_session).alias("outside_session"),
        (first_arrival - F.col("event_tm") > F.lit(LATE_ARRIVAL_THRESHOLD)).alias(
            "arrived_late"
        ),
    )


def predict_corrections(
    versions: DataFrame, day: date | None, model_dir: str
) -> DataFrame:
    """Train on earlier dates and score ``day``, with each exchange's correction rate as baseline."""
    training = checkpoint(
        build_record_examples(versions.where(F.col("trade_dt") < calendar_day(day)))
    )
    CORRECTION_RISK_CLASSIFIER.train(training, model_dir)
    rates = training.groupBy("exchange").agg(
        F.avg(F.col("superseded").cast("int")).alias("rate")
    )
    held_out = build_record_examples(
        versions.where(F.col("trade_dt") == calendar_day(day))
    )
    with_rates = held_out.join(broadcast_if_small(rates), "exchange", "left").fillna(
        0.0, "rate"
    )
    scored = checkpoint(CORRECTION_RISK_CLASSIFIER.score(with_rates, model_dir))
    report_metrics(
        versions.sparkSession,
        model_dir,
        CORRECTION_RISK_CLASSIFIER.quality(scored, "rate"),
    )
    return scored.select(*RECORD_KEY, "superseded", "risk")
