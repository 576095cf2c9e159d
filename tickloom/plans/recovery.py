"""Recover records from rejected lines that are malformed but contain complete data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.plans.checks import require_same_counts
from tickloom.runtime.scratch import written
from tickloom.schemas import RECORD_SCHEMA, VALUE_COLUMNS
from tickloom.sources import strict_json
from tickloom.sources.feeds import JSON_KEYS, JSON_NUMBER_PATTERN, parse_feed
from tickloom.sources.lake import EventLake

_NUMERIC_COLUMNS = ("event_seq_nb", *VALUE_COLUMNS)


def recover_lines(rejected: DataFrame, output_folder: str) -> DataFrame:
    """Reprocess rejected ``file_path, raw`` lines and return every fragment with its outcome.

    After validating that every line is accounted for, overwrite the ``<output_folder>/recovered``
    lake with the recovered events and the ``<output_folder>/rejected`` table with the rest.
    """
    fragments = written(recover_fragments(rejected))
    require_same_counts(
        rejected, fragments.where(F.col("piece_nb") == 1), ["file_path"]
    )
    events = fragments.where("recovered").withColumn("partition", F.col("rec_type"))
    EventLake(rejected.sparkSession, f"{output_folder}/recovered").replace(events)
    unrecovered = fragments.where(~F.col("recovered")).select(
        "file_path", "raw", "piece_nb"
    )
    unrecovered.write.mode("overwrite").parquet(f"{output_folder}/rejected")
    return fragments


def recover_fragments(rejected: DataFrame) -> DataFrame:
    """Leniently parse rejected lines, returning one row per fragment.

    A fragment is one JSON object from a line that holds several, or otherwise the whole line, and
    may be CSV or JSON. Parsing tolerates semicolons in place of all commas, quoted numbers, a
    padded or lowercase record type, a padded or slash-separated date, and a T separator in
    timestamps. No values are inferred or imputed.
    """
    objects = F.coalesce(strict_json.extract_objects(F.col("raw")), F.array("raw"))
    fragments = rejected.select(
        "file_path", "raw", F.posexplode(objects).alias("position", "line")
    )
    line = F.col("line")
    is_json = F.col("line").rlike(r"\A\s*+\{")
    comma_delimited = F.when(line.contains(","), line).otherwise(
        F.translate(line, ";", ",")
    )

    csv_repairs = {
        name: F.regexp_replace(name, r'\A *"(\S+)" *\z', "$1")
        for name in _NUMERIC_COLUMNS
    }
    json_repairs = {
        name: F.coalesce(name, _extract_quoted_json_number(name))
        for name in _NUMERIC_COLUMNS
    }
    csv_fragments = fragments.where(~is_json).withColumn("line", comma_delimited)
    parsed = parse_feed(
        csv_fragments, "csv", _header_repairs() | csv_repairs
    ).unionByName(
        parse_feed(fragments.where(is_json), "json", _header_repairs() | json_repairs)
    )
    fragment_number = (F.col("position") + 1).alias("piece_nb")
    is_recovered = F.isnull("reject_reason").alias("recovered")
    return parsed.select(
        "file_path", "raw", fragment_number, is_recovered, *RECORD_SCHEMA.names
    )


def _header_repairs() -> dict[str, Column]:
    return {
        "rec_type": F.translate(F.trim("rec_type"), "tq", "TQ"),
        "trade_dt": F.regexp_replace(F.trim("trade_dt"), r"/(\d+)/", "-$1-"),
        "event_tm": F.translate("event_tm", "T", " "),
        "arrival_tm": F.translate("arrival_tm", "T", " "),
    }


def _extract_quoted_json_number(column_name: str) -> Column:
    text = strict_json.string_value(strict_json.get_member(JSON_KEYS[column_name]))
    return F.when(text.rlike(rf"\A{JSON_NUMBER_PATTERN}\z"), text)
