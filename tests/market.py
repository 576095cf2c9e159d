"""Builders for small market test datasets. All symbols, exchanges and prices are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import EVENT_SCHEMA, LINE_SCHEMA, QUOTE_SCHEMA, TRADE_SCHEMA
from tickloom.sources.store import DatePartitionedTable

FRIDAY, MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (7, 10, 11, 12))

BAD_EVENT = {"partition": "B"}

ARCHIVE_SCHEMAS = {
    "csv_lines": LINE_SCHEMA,
    "json_lines": LINE_SCHEMA,
    "common_events": EVENT_SCHEMA,
    "eod_trades": TRADE_SCHEMA,
    "eod_quotes": QUOTE_SCHEMA,
}


def at(clock: str, day: date = MONDAY) -> datetime:
    return datetime.combine(day, time.fromisoformat(clock))


def make_trade(clock: str, price: float | None, **header) -> dict:
    return {**_make_header("T", clock, **header), "trade_pr": price}


def make_quote(
    clock: str,
    bid: float | None = 10.0,
    ask: float | None = 11.0,
    sizes: tuple[int | None, int | None] = (100, 100),
    **header,
) -> dict:
    quote_fields = {
        "bid_pr": bid,
        "bid_size": sizes[0],
        "ask_pr": ask,
        "ask_size": sizes[1],
    }
    return {**_make_header("Q", clock, **header), **quote_fields}


def _make_header(
    rec_type: str,
    clock: str,
    day: date = MONDAY,
    symbol: str | None = "AAA",
    exchange: str | None = "X",
    number: int | None = 1,
    arrived: str = "17:00",
) -> dict:
    return {
        "trade_dt": day,
        "rec_type": rec_type,
        "symbol": symbol,
        "exchange": exchange,
        "event_tm": at(clock, day),
        "event_seq_nb": number,
        "arrival_tm": at(arrived, day),
        "partition": rec_type,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(rows: Iterable[Mapping], schema: StructType = EVENT_SCHEMA) -> list[tuple]:
    return [tuple(row.get(name) for name in schema.names) for row in rows]


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_feed_fields(record: Mapping) -> dict:
    """Convert a record to the exchanges' raw feed fields, in CSV column order."""
    fields = {
        "trade_dt": str(record["trade_dt"]),
        "file_tm": record["arrival_tm"].isoformat(" ", "microseconds"),
        "event_type": record["rec_type"],
        "symbol": record["symbol"],
        "event_tm": record["event_tm"].isoformat(" ", "microseconds"),
        "event_seq_nb": record["event_seq_nb"],
        "exchange": record["exchange"],
    }
    if record["rec_type"] == "T":
        return {**fields, "price": record["trade_pr"]}
    return {
        **fields,
        **{key: record[key] for key in ("bid_pr", "bid_size", "ask_pr", "ask_size")},
    }


def to_feed_line(feed: str, record: Mapping) -> str:
    fields = to_feed_fields(record)
    return json.dumps(fields) if feed == "json" else ",".join(map(str, fields.values()))


def write_landing_file(root: Path, path: str, *lines: Mapping | str) -> None:
    """Write a file at ``<feed>/<date>/<exchange>/<name>``, with records in that feed's format."""
    feed = path.partition("/")[0]
    raw_lines = (
        line if isinstance(line, str) else to_feed_line(feed, line) for line in lines
    )
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(
        "".join(f"{line}\n" for line in raw_lines), encoding="utf-8"
    )


def get_data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file visible to Spark under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
        if not any(
            name.startswith(("_", ".")) for name in path.relative_to(folder).parts
        )
    }


def get_partition_file_mtimes(
    table: DatePartitionedTable, day: date
) -> dict[Path, int]:
    mtimes = get_data_file_mtimes(f"{table.path}/{table.date_column}={day}")
    assert mtimes, f"nothing is stored for {day}"
    return mtimes
