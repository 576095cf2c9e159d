"""Split skewed ordered groups into contiguous slices that separate tasks can process.

A window function sends each group to one task, and adaptive query execution (AQE) cannot split it.
As in range partitioning, a sample is used to find the skewed groups and pick evenly spaced
boundaries in their sort order. Boundaries adapt to skew wherever it occurs: in one symbol, one
minute or one timestamp. They affect only load balancing, never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.joins import join_null_safe, union_by_name
from tickloom.runtime.scratch import checkpoint
from tickloom.settings import MAX_TASK_ROWS, MIN_SLICE_ROWS

# Columns added to sliced rows: the group ID (null unless the group is split) and the slice index
# within the group, which is non-decreasing in the group's sort order.
CUT_GROUP_COLUMN = "_cut_group"
SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries of all skewed groups.

    There are at most about four per task, so the boundaries, and any table with one row per slice,
    are small enough to broadcast.
    """

    by: Sequence[str]
    order: Sequence[str]
    points: DataFrame
    most_per_group: int

    def assign_slices(self, df: DataFrame) -> DataFrame:
        """Add ``CUT_GROUP_COLUMN`` and ``SLICE_COLUMN`` using a codegen-friendly binary search."""
        sort_key = F.when(F.col(CUT_GROUP_COLUMN).isNotNull(), F.struct(*self.order))
        df = join_null_safe(df, F.broadcast(self.points), self.by, "left")
        df = df.withColumns({SLICE_COLUMN: F.lit(0), "_place": sort_key})
        for bit in reversed(range(self.most_per_group.bit_length())):
            step = 1 << bit
            reached_boundary = F.get(
                "_points", F.col(SLICE_COLUMN) + (step - 1)
            ) <= F.col("_place")
            df = df.withColumn(
                SLICE_COLUMN,
                F.col(SLICE_COLUMN) + F.when(reached_boundary, step).otherwise(0),
            )
        return df.drop("_points", "_place")

    def slices(self) -> DataFrame:
        """Return ``CUT_GROUP_COLUMN`` and ``SLICE_COLUMN`` for all slices, including empty ones."""
        slice_indices = F.sequence(F.lit(0), F.size("_points"))
        return self.points.select(
            CUT_GROUP_COLUMN, F.explode(slice_indices).alias(SLICE_COLUMN)
        )


@dataclass(frozen=True)
class KeySample:
    """A sample of table keys that several operators can reuse to compute slice boundaries.

    ``parts`` holds one sample per table, and is empty if the combined input is too small to split.
    ``sizes`` holds the row count of each table.
    """

    parts: Sequence[DataFrame]
    sizes: Sequence[int]
    rows_per_slice: int

    @classmethod
    def of(cls, dfs: Sequence[DataFrame], columns: Sequence[str]) -> KeySample:
        """Sample each input separately, as a union would build every row before it is dropped."""
        spark = dfs[0].sparkSession
        key_dfs = [df.select(*columns) for df in dfs]
        tagged_df = union_by_name(
            df.select(F.lit(i).alias("part")) for i, df in enumerate(key_dfs)
        )
        row_counts = list(
            tagged_df.agg(
                *(F.count_if(tagged_df.part == i) for i in range(len(key_dfs)))
            ).first()
        )
        n_rows = sum(row_counts)
        n_slices = _SLICES_PER_TASK * max(
            n_tasks(spark), estimate_sort_tasks(spark, n_rows) or 0
        )
        slice_rows = max(MIN_SLICE_ROWS.get(spark), n_rows // n_slices)
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        samples = [
            df.sample(samples_per_slice / slice_rows, seed)
            for seed, df in enumerate(key_dfs)
        ]
        return cls(
            samples if n_rows >= 2 * slice_rows else [], row_counts, samples_per_slice
        )

    def saved(self) -> KeySample:
        """Checkpoint the sample so that it is computed once for all consumers."""
        return self.map(checkpoint)

    def only(self, index: int) -> KeySample:
        selection = slice(index, index + 1)
        return replace(self, parts=self.parts[selection], sizes=self.sizes[selection])

    def map(
        self, transform: Callable[[DataFrame], DataFrame], fanout: int = 1
    ) -> KeySample:
        """Apply ``transform``, which emits ``fanout`` rows per input row, to each sample."""
        row_counts = [fanout * n_rows for n_rows in self.sizes]
        return replace(
            self, parts=[transform(df) for df in self.parts], sizes=row_counts
        )

    def cuts(self, by: Sequence[str], order: Sequence[str]) -> SliceBoundaries | None:
        """Return boundaries for groups over half a task's share of rows; None if there are none."""
        if not self.parts:
            return None
        samples_per_slice = self.rows_per_slice
        slice_starts = F.filter(
            "_sample", lambda _, index: (index > 0) & (index % samples_per_slice == 0)
        )
        skewed_groups = (
            union_by_name(self.parts)
            .groupBy(*by)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_sample"))
            .where(F.size("_sample") >= 2 * samples_per_slice)
            .select(
                *by,
                F.monotonically_increasing_id().alias(CUT_GROUP_COLUMN),
                slice_starts.alias("_points"),
            )
        )
        # Collect to the driver so that every plan branch and task retry sees the same boundaries.
        boundaries = skewed_groups.toArrow()
        if boundaries.num_rows == 0:
            return None
        boundaries_df = skewed_groups.sparkSession.createDataFrame(
            boundaries, skewed_groups.schema
        )
        return SliceBoundaries(
            by,
            order,
            boundaries_df,
            max(len(points) for points in boundaries["_points"]),
        )


def estimate_sort_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count needed to sort ``n_rows`` in bounded memory; None if one task suffices.

    The session's shuffle partition count does not scale with the data, and AQE coalesces partitions
    by compressed size, which is a small fraction of their memory footprint during a sort.
    """
    min_tasks = n_rows / MAX_TASK_ROWS.get(spark)
    n_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / n_cores) * n_cores if min_tasks > 1 else None


def n_tasks(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
