"""The event lake: every received version of each trade and quote, plus one row per bad line."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import is_in_dates
from tickloom.runtime.files import (
    COMPLETE_MARKER,
    HadoopFileSystem,
    create_file_stream_reader,
)
from tickloom.runtime.journal import SUCCESS, Journal
from tickloom.runtime.scratch import get_checkpoint_folder
from tickloom.schemas import BAD, EVENT_SCHEMA, build_schema
from tickloom.sources.store import create_empty_df

_STAGED = "staged"
_LEDGER_FOLDER = "_loads"
_PARTITION_PREFIXES = ("partition=", "trade_dt=")


@dataclass(frozen=True)
class Load:
    """Metadata for one batch of ingested files. ``number`` increases with each load."""

    number: int
    name: str
    trade_dates: list[date]
    n_files: int
    n_lines: int
    n_bad_lines: int


class EventLake:
    """A Parquet table partitioned by ``partition`` (T, Q, B), under ``trade_dt`` once compacted.

    The hidden ``_loads`` directory is the ingestion ledger. It records the source files each load
    ingested and the part files it wrote. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.successor = f"{self.root}.next"
        self._ledger = f"{self.root}/{_LEDGER_FOLDER}"
        self._files = HadoopFileSystem(spark, root)

    def read(self, trade_dates: Iterable[date] | None = None) -> DataFrame:
        """Read events, optionally for ``trade_dates``. Filters on ``partition`` enable pruning."""
        if self._files.exists(self._switch_marker):
            raise RuntimeError(
                f"{self.root} is incomplete until its compaction has been finished"
            )
        events = self._read([self.root] if self._files.exists(self.root) else [])
        if trade_dates is None:
            return events
        return events.where(is_in_dates("trade_dt", trade_dates))

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the events of ``loads``, or all events on their dates if they were compacted."""
        manifests = (
            self._files.read_text(f"{self._ledger}/{load.name}/parts.txt")
            for load in loads
        )
        part_paths = [
            f"{self.root}/{part_file}"
            for manifest in manifests
            for part_file in manifest.splitlines()
        ]
        if all(map(self._files.exists, part_paths)):
            return self._read(part_paths)
        return self.read({day for load in loads for day in load.trade_dates})

    @contextmanager
    def split_by_date(self, trade_dates: Sequence[date]) -> Iterator["EventLake"]:
        """Yield a lake for reading each of ``trade_dates`` without scanning the others' files.

        Yields this lake if it is already partitioned by date or fewer than two dates are requested.
        Otherwise yields a temporary date-partitioned copy that is deleted on exit.
        """
        if self.is_dated() or len(trade_dates) < 2:
            yield self
            return
        checkpoint_dir = get_checkpoint_folder(self.spark)
        partition_columns = ("trade_dt", "partition")
        with HadoopFileSystem(self.spark, checkpoint_dir).temporary_folder(
            checkpoint_dir
        ) as temp_dir:
            rebalanced_df = self.read(trade_dates).hint("rebalance", *partition_columns)
            rebalanced_df.write.partitionBy(*partition_columns).parquet(
                f"{temp_dir}/lake"
            )
            yield EventLake(self.spark, f"{temp_dir}/lake")

    def stream(self, **options: str) -> DataFrame:
        """Stream events as files are added. ``options`` are passed to Spark's file source."""
        events = (
            create_file_stream_reader(self.spark)
            .schema(EVENT_SCHEMA)
            .options(**options)
            .parquet(self.root)
        )
        return events.select(*EVENT_SCHEMA.names)

    def replace(self, events: DataFrame) -> None:
        """Overwrite the lake with ``events`` and clear its ledger. Rejects non-lake directories."""
        self._prepare_to_replace()
        writer = events.select(*EVENT_SCHEMA.names).write.partitionBy("partition")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.root
        )

    def empty_successor(self) -> "EventLake":
        """Create an empty sibling lake to populate before calling :meth:`switch_to_successor`."""
        if self.is_stream_output():
            raise ValueError(
                f"{self.root} belongs to a stream, which would lose track of it"
            )
        self._prepare_to_replace()
        successor = EventLake(self.spark, self.successor)
        successor.replace(create_empty_df(self.spark, EVENT_SCHEMA))
        self._files.make_folder(successor._ledger)
        return successor

    def append(self, events: DataFrame, file_paths: Sequence[str]) -> None:
        """Append the events parsed from ``file_paths`` without modifying any existing file.

        The events and file manifest are staged in a hidden directory, then committed by a single
        journal entry. Events are published only after that commit, so a failure at any point
        neither loses nor duplicates a file.
        """
        if self.is_stream_output():
            raise ValueError(
                f"{self.root} belongs to a stream, whose readers miss added files"
            )
        load_id = uuid.uuid4().hex
        observation = Observation()
        load_dir = f"{self._ledger}/{load_id}"
        observed_df = events.select(*EVENT_SCHEMA.names).observe(
            observation,
            F.sort_array(F.collect_set("trade_dt"))
            .cast("array<string>")
            .alias("trade_dates"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("partition") == BAD).alias("n_bad_lines"),
        )
        partition_columns = (
            ["trade_dt", "partition"] if self.is_dated() else ["partition"]
        )
        observed_df.write.partitionBy(*partition_columns).parquet(f"{load_dir}/events")
        part_files = self._files.walk(f"{load_dir}/events")
        self._files.write_text(f"{load_dir}/parts.txt", "\n".join(part_files))
        self._files.write_text(f"{load_dir}/files.txt", "\n".join(file_paths))
        self._journal().record(
            load_id, _STAGED, n_files=len(file_paths), **observation.get
        )
        self.recover()

    def loads(self) -> list[Load]:
        loads = []
        for entry in self._journal().latest(SUCCESS).values():
            trade_dates = [
                date.fromisoformat(day) for day in entry.details["trade_dates"]
            ]
            loads.append(
                Load(
                    entry.number,
                    entry.step,
                    **{**entry.details, "trade_dates": trade_dates},
                )
            )
        return loads

    def ingested_files(self) -> DataFrame:
        """Return the ``file_path`` of every source file recorded in the ledger."""
        manifest_paths = [
            f"{self._ledger}/{load_id}/files.txt"
            for load_id in self._journal().latest()
        ]
        if not manifest_paths:
            return create_empty_df(self.spark, build_schema("file_path"))
        return self.spark.read.text(manifest_paths, lineSep="\n").toDF("file_path")

    def is_dated(self) -> bool:
        """Return whether the lake has been compacted into trade date partitions."""
        return any(
            name.startswith("trade_dt=") for name in self._files.names(self.root)
        )

    def is_stream_output(self) -> bool:
        """Return whether the lake is written by a streaming file sink with its own metadata log."""
        return self._files.exists(f"{self.root}/_spark_metadata")

    def switch_to_successor(self, trade_dates: Iterable[date] | None = None) -> str:
        """Replace the partitions for ``trade_dates`` (default: all) with those in ``successor``.

        The ledger is also replaced if the successor has one. Returns the backup directory that
        holds the old partitions.
        """
        backup_dir = f"{self.root}.before-{uuid.uuid4().hex}"
        replaced_dirs = set(self._files.names(self.root))
        if trade_dates is not None:
            replaced_dirs &= {f"trade_dt={day}" for day in trade_dates}
        if self._files.exists(
            f"{self.successor}/{_LEDGER_FOLDER}"
        ) and self._files.exists(self._ledger):
            replaced_dirs.add(_LEDGER_FOLDER)
        self._files.write_text(
            self._switch_marker, "\n".join([backup_dir, *sorted(replaced_dirs)])
        )
        self._finish_switch()
        return backup_dir

    def recover(self) -> None:
        """Complete any partition swap or append that was committed but interrupted."""
        self._finish_switch()
        journal = self._journal()
        for load_id, entry in journal.latest().items():
            if entry.status == _STAGED:
                self._files.publish(f"{self._ledger}/{load_id}/events", self.root)
                journal.record(load_id, SUCCESS, **entry.details)

    def _prepare_to_replace(self) -> None:
        if not all(
            name.startswith(_PARTITION_PREFIXES)
            for name in self._files.names(self.root)
        ):
            raise ValueError(f"{self.root} holds something other than an event lake")
        self.recover()

    def _finish_switch(self) -> None:
        if not self._files.exists(self._switch_marker):
            return
        backup_dir, *replaced_dirs = self._files.read_text(
            self._switch_marker
        ).splitlines()
        self._files.make_folder(backup_dir)
        for name in replaced_dirs:
            if not self._files.exists(f"{backup_dir}/{name}"):
                self._files.rename(f"{self.root}/{name}", f"{backup_dir}/{name}")
        self._files.publish(self.successor, self.root)
        if self._files.exists(f"{self.successor}/{_LEDGER_FOLDER}"):
            self._files.rename(f"{self.successor}/{_LEDGER_FOLDER}", self._ledger)
        self._files.rename(self._switch_marker, f"{backup_dir}/{COMPLETE_MARKER}")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, EVENT_SCHEMA)
        reader = self.spark.read.schema(EVENT_SCHEMA).option("basePath", self.root)
        return reader.parquet(*paths).select(*EVENT_SCHEMA.names)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self._ledger}/journal")

    @property
    def _switch_marker(self) -> str:
        return f"{self.successor}/{COMPLETE_MARKER}"
