"""Audits of landing zone files. Each takes lines as ``feed, landing_dt, file_path, line``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import with_group_aggregates
from tickloom.schemas import BAD, QUOTE, TRADE
from tickloom.sources import strict_json
from tickloom.sources.feeds import JSON_KEYS, parse_lines

_FILE_KEY = ("feed", "landing_dt", "file_path")

# Number of differently seeded 64-bit hashes in a line's digest.
_DIGEST_PARTS = 3


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's trade, quote, bad, duplicate and late line counts and event time range."""
    distinct_lines = lines.groupBy(*_FILE_KEY, "line").agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    rec_type = F.col("partition")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    return (
        parse_lines(distinct_lines)
        .groupBy(*_FILE_KEY)
        .agg(
            F.sum(copies).alias("n_lines"),
            count_lines_where(rec_type == TRADE).alias("trade_lines"),
            count_lines_where(rec_type == QUOTE).alias("quote_lines"),
            count_lines_where(rec_type == BAD).alias("bad_lines"),
            F.sum(copies - 1).alias("repeated_lines"),
            count_lines_where(F.col("trade_dt") < F.col("landing_dt")).alias(
                "late_lines"
            ),
            F.min("event_tm").alias("first_event_tm"),
            F.max("event_tm").alias("last_event_tm"),
        )
    )


def find_redeliveries(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in any order, as an earlier file from the same feed.

    A file's fingerprint is the sum of its lines' 192-bit digests. It is order-independent,
    accounts for duplicate lines, and is aggregated map-side, so the raw text is never shuffled.
    """
    fingerprint = {
        f"part_{seed}": F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(20)"))
        for seed in range(_DIGEST_PARTS)
    }
    files = lines.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        *(part.alias(name) for name, part in fingerprint.items()),
    )
    landing_order = F.struct("landing_dt", "file_path")
    return (
        with_group_aggregates(
            files, ["feed", "n_lines", *fingerprint], original=F.min(landing_order)
        )
        .where(landing_order != F.col("original"))
        .select(
            *_FILE_KEY, F.col("original.file_path").alias("original_path"), "n_lines"
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the JSON feed's top-level keys and value types per day, with first-seen dates."""
    members = strict_json.explode_members(lines.where(F.col("feed") == "json"))
    daily_counts = members.groupBy(
        "landing_dt",
        F.col("key").alias("field_name"),
        strict_json.get_json_type(F.col("value")).alias("json_type"),
    ).agg(F.count("*").alias("n_lines"))
    field_window = Window.partitionBy("field_name", "json_type")
    return daily_counts.withColumns(
        {
            "first_seen_dt": F.min("landing_dt").over(field_window),
            "in_schema": F.col("field_name").isin(*JSON_KEYS.values()),
        }
    )
