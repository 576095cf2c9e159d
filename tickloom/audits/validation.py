"""Check parsed trades and quotes for missing or invalid values and misspelt symbols."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import any_null, any_of
from tickloom.functions.prices import is_finite, is_valid_price
from tickloom.operators.joins import with_group_aggregates
from tickloom.operators.versions import is_trade_or_quote, values_for_record_type
from tickloom.plans.checks import require_same_counts
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import IDENTITY_COLUMNS, VALUE_COLUMNS_BY_TYPE


class ValidationResult(NamedTuple):
    passed: DataFrame
    failed: DataFrame


def _violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition, in reporting order. Null is not a violation."""
    value_cols = values_for_record_type()
    bid = value_cols["bid_pr"]
    ask = value_cols["ask_pr"]
    has_empty_key = (F.col("symbol") == "") | (F.col("exchange") == "")
    return {
        "missing_key": any_null([*IDENTITY_COLUMNS, "arrival_tm"]) | has_empty_key,
        "missing_value": any_of(
            (F.col("partition") == rec_type) & any_null(columns)
            for rec_type, columns in VALUE_COLUMNS_BY_TYPE.items()
        ),
        "bad_price": any_of(
            ~is_valid_price(price) for price in (value_cols["trade_pr"], bid, ask)
        ),
        "bad_size": (value_cols["bid_size"] <= 0) | (value_cols["ask_size"] <= 0),
        "crossed_quote": is_finite(bid) & is_finite(ask) & (bid > ask),
        "wrong_date": F.col("event_tm").cast("date") != F.col("trade_dt"),
        "early_arrival": F.col("arrival_tm") < F.col("event_tm"),
    }


def with_violations(events: DataFrame) -> DataFrame:
    """Return trades and quotes with ``violations``, a comma-separated list of failed rules."""
    failed_rules = (
        F.when(condition, name) for name, condition in _violation_conditions().items()
    )
    return events.where(is_trade_or_quote()).withColumn(
        "violations", F.concat_ws(",", *failed_rules)
    )


def validate_events(events: DataFrame, path: str) -> ValidationResult:
    """Write valid and quarantined rows to separate partitions under a new ``path``, in one pass.

    Raises if the written row counts do not match the number of rows validated.
    """
    outcome = F.when(F.col("violations") == "", "passed").otherwise("quarantined")
    validated = with_violations(events).withColumn("outcome", outcome)
    validated.write.partitionBy("outcome").parquet(path)

    written = events.sparkSession.read.schema(validated.schema).parquet(path)
    require_same_counts(validated, written, ["partition"])
    has_passed = F.col("outcome") == "passed"
    return ValidationResult(
        passed=written.where(has_passed).drop("outcome", "violations"),
        failed=written.where(~has_passed).drop("outcome"),
    )


def find_misspelt_symbols(records: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case or surrounding spaces.

    All jobs match symbols exactly, so these records miss the intended symbol's prices and close.
    """
    symbol_stats = records.groupBy("symbol").agg(
        F.count("*").alias("n_records"),
        F.min("trade_dt").alias("first_dt"),
        F.max("trade_dt").alias("last_dt"),
        F.translate(F.trim("symbol"), ascii_lowercase, ascii_uppercase).alias("plain"),
    )
    most_frequent = F.min_by("symbol", F.struct(-F.col("n_records"), "symbol"))
    return (
        with_group_aggregates(
            checkpoint(symbol_stats), ["plain"], usual_symbol=most_frequent
        )
        .where(F.col("symbol") != F.col("usual_symbol"))
        .select("symbol", "usual_symbol", "n_records", "first_dt", "last_dt")
    )
