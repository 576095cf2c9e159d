"""The landing zone for raw exchange files, laid out as ``<feed>/<date>/<exchange>/<name>.txt``."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.runtime.concurrency import map_concurrently
from tickloom.runtime.files import HadoopFileSystem, create_file_stream_reader
from tickloom.sources.feeds import FEEDS
from tickloom.sources.store import create_empty_df

# A date directory is named 2025-02-27, or landing_dt=2025-02-27 if Spark wrote it.
_DATE_FOLDER_PATTERN = r"(?:landing_dt=)?(\d{4}-\d\d-\d\d)"
_FILE_LOOKUP_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{txt,txt.gz}",
}
_LINE_SCHEMA = "feed string, landing_dt date, file_path string, line string"


class Landing:
    """Reads raw files as ``feed, landing_dt, file_path, line``, with paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)

    def folders(
        self, feed: str, dates: Iterable[date] | None = None
    ) -> dict[str, date]:
        """Map a feed's relative directory paths to landing dates, limited to ``dates`` if given."""
        requested_dates = None if dates is None else set(dates)
        names = self._files.names(f"{self.root}/{feed}")
        matches = filter(
            None, (re.fullmatch(_DATE_FOLDER_PATTERN, name) for name in names)
        )
        dates_by_path = {
            f"{feed}/{match[0]}": date.fromisoformat(match[1]) for match in matches
        }
        return {
            path: day
            for path, day in dates_by_path.items()
            if requested_dates is None or day in requested_dates
        }

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the lines that landed on ``dates`` (default: all)."""
        return self.read_paths(
            [path for feed in FEEDS for path in self.folders(feed, dates)]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read lines from the given files or directories."""
        feed_dfs = []
        for feed in FEEDS:
            if full_paths := [
                self._locate(path) for path in paths if path.startswith(f"{feed}/")
            ]:
                text_df = self.spark.read.options(**_FILE_LOOKUP_OPTIONS).text(
                    full_paths
                )
                feed_dfs.append(self._with_origin(text_df, feed))
        if not feed_dfs:
            return create_empty_df(self.spark, StructType.fromDDL(_LINE_SCHEMA))
        return reduce(DataFrame.unionByName, feed_dfs)

    def list_files(self, dates: Sequence[date] | None = None) -> DataFrame:
        """List the ``file_path`` of every file that landed on ``dates``, without opening any."""
        date_dirs = [
            self._locate(path) for feed in FEEDS for path in self.folders(feed, dates)
        ]
        if not date_dirs:
            return self.read_paths([]).select("file_path")
        files_df = (
            self.spark.read.options(**_FILE_LOOKUP_OPTIONS)
            .format("binaryFile")
            .load(date_dirs)
        )
        return files_df.select(self._relative(F.col("path")).alias("file_path"))

    def stream(self, feed: str, **options: str) -> DataFrame:
        """Stream a feed's lines as files arrive. ``options`` are passed to Spark's file source."""
        self._files.make_folder(f"{self.root}/{feed}")
        text_df = (
            create_file_stream_reader(self.spark)
            .options(**_FILE_LOOKUP_OPTIONS, **options)
            .text(self._locate(feed))
        )
        return self._with_origin(text_df, feed)

    def restore(
        self,
        lines: DataFrame,
        feeds: Sequence[str] = FEEDS,
        keep_files_apart: bool = False,
    ) -> None:
        """Write archived lines back to the landing zone as text files for re-ingestion.

        ``keep_files_apart`` writes each source file to its own directory, at the cost of a shuffle.
        A very large source file is split into multiple part files within that directory.
        """
        partition_columns = (
            ["landing_dt", "file"] if keep_files_apart else ["landing_dt"]
        )

        def restore_feed(feed: str) -> None:
            feed_lines = lines.where(F.col("feed") == feed).withColumn(
                "file", F.xxhash64("file_path")
            )
            if keep_files_apart:
                feed_lines = feed_lines.hint("rebalance", *partition_columns)
            # Readers strip a byte order mark from a file's first line, so sort lines with one last.
            feed_lines = feed_lines.sortWithinPartitions(
                *partition_columns, F.col("line").startswith("\N{BOM}")
            )
            writer = feed_lines.select(*partition_columns, "line").write.mode("append")
            writer.partitionBy(*partition_columns).text(f"{self.root}/{feed}")

        map_concurrently(self.spark, feeds, restore_feed)

    def _with_origin(self, text_df: DataFrame, feed: str) -> DataFrame:
        path = self._relative(F.col("_metadata.file_path"))
        landing_dt = F.regexp_extract(
            path, f"^{feed}/{_DATE_FOLDER_PATTERN}/", 1
        ).try_cast("date")
        return text_df.select(
            F.lit(feed).alias("feed"),
            landing_dt.alias("landing_dt"),
            F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("file_path"),
            F.col("value").alias("line"),
        )

    def _relative(self, file_uri: Column) -> Column:
        scheme_and_root = (
            f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._files.depth(self.root)}}}/"
        )
        return F.regexp_replace(file_uri, scheme_and_root, "")

    def _locate(self, path: str) -> str:
        """Return the full path with glob characters escaped so that Spark reads it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.root}/{path}")
