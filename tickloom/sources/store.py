"""Date-partitioned Parquet tables and the trade and quote store built on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.clock import is_in_dates
from tickloom.operators.joins import fits_broadcast
from tickloom.operators.slices import estimate_sort_tasks
from tickloom.runtime.files import COMPLETE_MARKER, HadoopFileSystem
from tickloom.runtime.scratch import checkpoint

# A task can write to this many date partitions and still produce reasonably sized files.
FEW_DATES_THRESHOLD = 10

# An upsert compacts a partition's small files once their count exceeds this limit.
_MAX_SMALL_FILES = 32
_SMALL_FILE_BYTES = 4 * 1024 * 1024


def get_table_path(archive: str, name: str) -> str:
    """Return the path of a table in a market archive, which may be a file or a directory."""
    return f"{archive.rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).where(F.lit(False))


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by date. Concurrent writers are not supported.

    Files replaced by an upsert or a validated overwrite are moved to ``_superseded``, which
    readers ignore, and are retained until the table's owner cleans them up.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "trade_dt"
    file_order: Sequence[str] = ("symbol", "event_tm")

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, using only the directory names."""
        names = self._files.names(self.path)
        prefix = f"{self.date_column}="
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} is not laid out in folders by {self.date_column}"
            )
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def has_date_folders(self) -> bool:
        """Return whether date partitions exist; False for a missing or unpartitioned table."""
        return any(
            name.startswith(f"{self.date_column}=")
            for name in self._files.names(self.path)
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates`` (default: all) without listing files in any others."""
        days = (
            self.dates()
            if dates is None
            else sorted(set(dates).intersection(self.dates()))
        )
        return self._read([self._folder(day) for day in days])

    def replace_dates(
        self, rows: DataFrame, n_dates: int | None = None, n_rows: int = 0
    ) -> None:
        """Overwrite only the date partitions present in ``rows``.

        Each task writes one file per date, so the rows are first rebalanced by date, unless
        ``n_dates`` is too small to justify the shuffle. In that case they are repartitioned
        only if ``n_rows`` is too large to sort within the existing partitions.
        """
        self.recover()
        has_few_dates = n_dates is not None and n_dates <= FEW_DATES_THRESHOLD
        self._write(
            self._in_bounded_tasks(rows, n_rows)
            if has_few_dates
            else self._regrouped(rows)
        )

    def replace_checked(
        self,
        rows: DataFrame,
        days: Sequence[date],
        check: Callable[[DataFrame], None],
        is_ordered: bool = False,
    ) -> None:
        """Overwrite ``days`` with ``rows``, unless ``check`` raises on the staged output.

        Set ``is_ordered`` if each task's rows are already sorted by date and ``file_order``. Spark
        cannot always detect this and would buffer them all in memory for a redundant sort.
        """
        self.recover()
        partition_dirs = map(self._folder, days)
        old_files = [
            f"{subdir}/{name}"
            for subdir in partition_dirs
            for name in self._files.names(self._at(subdir))
        ]
        if len(days) <= FEW_DATES_THRESHOLD:
            self._exchange(old_files, rows, check, is_ordered)
        else:
            self._exchange(old_files, self._regrouped(rows), check)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[date]:
        """Upsert the rows for each ``key`` in ``changes`` and return the affected dates.

        ``merge_fn`` receives the existing rows that match those keys and returns all rows to store
        for them. Only files with a matching key, or due for compaction, are rewritten.
        """
        self.recover()
        days = sorted(
            day for (day,) in changes.select(self.date_column).distinct().collect()
        )
        existing_days = sorted(set(days).intersection(self.dates()))
        if not existing_days:
            self.replace_dates(merge_fn(self._read([])), len(days))
            return days

        in_existing_partition = is_in_dates(self.date_column, existing_days)
        keys = checkpoint(changes.where(in_existing_partition).select(*key).distinct())
        # The key set is usually small, so broadcast it to avoid shuffling the unchanged rows.
        can_broadcast = fits_broadcast(keys)
        keys = F.broadcast(keys) if can_broadcast else keys
        old_files, n_rows = self._files_to_rewrite(existing_days, keys)
        existing = self._read(old_files)
        unchanged = existing.join(keys, list(key), "left_anti")
        merged = self._regrouped(merge_fn(existing.join(keys, list(key), "left_semi")))
        repartitioned = (
            self._in_bounded_tasks(unchanged, n_rows)
            if can_broadcast
            else self._regrouped(unchanged)
        )
        self._exchange(old_files, repartitioned.unionByName(merged))
        return days

    def recover(self) -> None:
        """Complete any file swap that was interrupted after being committed."""
        for name in self._files.names(self._pending):
            staging_dir = f"{self._pending}/{name}"
            commit_marker = f"{staging_dir}/{COMPLETE_MARKER}"
            applied_marker = f"{staging_dir}/_APPLIED"
            if self._files.exists(commit_marker) and not self._files.exists(
                applied_marker
            ):
                self._apply(staging_dir)
                self._files.write_text(applied_marker, "")

    def _files_to_rewrite(
        self, days: Sequence[date], keys: DataFrame
    ) -> tuple[list[str], int]:
        """Find the files that contain any of ``keys``, plus small files due for compaction.

        Returns their relative paths and total row count.
        """
        file_size = F.col("_metadata.file_size")
        file_name = F.col("_metadata.file_name")
        file_info = F.struct(
            self.date_column,
            file_name,
            (file_size < _SMALL_FILE_BYTES).alias("is_small"),
        )
        n_small_files = F.count_if("is_small").over(
            Window.partitionBy(self.date_column)
        )
        file_stats = (
            self.read(days)
            .select(*keys.columns, file_info.alias("_file"))
            .join(keys.withColumn("_changes", F.lit(True)), keys.columns, "left")
            .groupBy("_file")
            .agg(F.count("_changes").alias("n_changes"), F.count("*").alias("n_rows"))
            .select("_file.*", "n_changes", "n_rows")
            .withColumn(
                "is_clutter", F.col("is_small") & (n_small_files > _MAX_SMALL_FILES)
            )
            .where("n_changes > 0 OR is_clutter")
            .collect()
        )
        relative_paths = [
            f"{self._folder(row[0])}/{row.file_name}" for row in file_stats
        ]
        return relative_paths, sum(row.n_rows for row in file_stats)

    def _exchange(
        self,
        old_files: Sequence[str],
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        is_ordered: bool = False,
    ) -> None:
        """Write ``rows`` to a staging directory, then swap the new files in for ``old_files``.

        A commit marker is written before any file moves, so :meth:`recover` can finish the swap.
        """
        with self._files.temporary_folder(self._pending) as staging_dir:
            staging_table = replace(self, path=f"{staging_dir}/rows")
            staging_table._write(rows, is_ordered)
            if check:
                check(staging_table.read())
            self._files.write_text(
                f"{staging_dir}/{COMPLETE_MARKER}", "\n".join(old_files)
            )
            self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> None:
        self._files.publish(f"{staging_dir}/rows", self.path)
        for name in self._files.read_text(
            f"{staging_dir}/{COMPLETE_MARKER}"
        ).splitlines():
            if self._files.exists(self._at(name)):
                superseded_path = self._at(f"_superseded/{name}")
                self._files.make_folder(superseded_path.rpartition("/")[0])
                self._files.rename(self._at(name), superseded_path)

    def _read(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._at, relative_paths)).select(*self.schema.names)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date, keeping a small date in one task and splitting up a large one."""
        return rows.hint("rebalance", self.date_column)

    def _in_bounded_tasks(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Range-partition by date and ``file_order`` if ``n_rows`` needs more tasks than cores.

        Scans are split by compressed size, which is far less than the memory a sort needs.
        """
        n_tasks = estimate_sort_tasks(self.spark, n_rows) or 0
        if n_tasks <= self.spark.sparkContext.defaultParallelism:
            return rows
        # The hash lets rows with equal sort keys be split across range partitions.
        tie_breaker = F.xxhash64(*self.schema.names)
        return rows.repartitionByRange(
            n_tasks, self.date_column, *self.file_order, tie_breaker
        )

    def _folder(self, day: date) -> str:
        return f"{self.date_column}={day}"

    def _at(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _write(self, rows: DataFrame, is_ordered: bool = False) -> None:
        rows = rows.select(*self.schema.names)
        if not is_ordered:
            rows = rows.sortWithinPartitions(self.date_column, *self.file_order)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.date_column).parquet(self.path)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)


def overwrite_date_partitions(
    rows: DataFrame,
    path: str,
    date_column: str = "trade_dt",
    file_order: Sequence[str] = (),
    n_dates: int | None = None,
) -> DatePartitionedTable:
    """Write ``rows`` to the table at ``path``, overwriting only the date partitions they cover."""
    table = DatePartitionedTable(
        rows.sparkSession, path, rows.schema, date_column, file_order
    )
    table.replace_dates(rows, n_dates)
    return table


class MarketStore:
    """The corrected trade, corrected quote and enriched quote tables of the archive at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.trades = DatePartitionedTable(
            spark, get_table_path(root, "eod_trades"), schemas.TRADE_SCHEMA
        )
        self.quotes = DatePartitionedTable(
            spark, get_table_path(root, "eod_quotes"), schemas.QUOTE_SCHEMA
        )
        self.enriched = DatePartitionedTable(
            spark,
            get_table_path(root, "enriched_quotes"),
            schemas.ENRICHED_QUOTE_SCHEMA,
        )
        self.table_of_type = {schemas.TRADE: self.trades, schemas.QUOTE: self.quotes}

    def recover(self) -> None:
        """Complete any interrupted merge so that readers do not see incomplete partitions."""
        self.trades.recover()
        self.quotes.recover()

    def records(self) -> DataFrame:
        """Return the union of trades and quotes, filling missing value columns with null."""
        return self.trades.read().unionByName(
            self.quotes.read(), allowMissingColumns=True
        )
