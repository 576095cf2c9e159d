"""Skew-tolerant window functions over ordered groups of any size.

Each measure combines two parts: a window over the row's own slice of its group, and a carry, the
partial aggregate of the other slices, which are reduced to one row each before any shuffle. Groups
that are not skewed form a single slice, so without skew the plan is one plain window.

    OrderedGroups.of(trades, SYMBOL_DAY_KEY, TAPE_ORDER).scan(peak_pr=window_max("trade_pr")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, any_of, as_column
from tickloom.operators.slices import (
    CUT_GROUP_COLUMN,
    SLICE_COLUMN,
    SliceBoundaries,
    KeySample,
    estimate_sort_tasks,
)
from tickloom.runtime.scratch import checkpoint


class WindowFrame(Enum):
    """The rows of a group that a measure covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    NEXT = auto()
    ALL = auto()


@dataclass(frozen=True)
class Reducer:
    """An aggregate that ignores nulls, and a function merging two partial results, nearer first."""

    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = Reducer(F.sum, lambda left, right: F.coalesce(left + right, left, right))
_MAX = Reducer(F.max, F.greatest)
_MIN = Reducer(F.min, F.least)
_NEAREST = Reducer(lambda value: F.last(value, ignorenulls=True), F.coalesce)

# Maps each row-level frame to the slice-level frame used to compute its carry.
_CARRY_FRAMES = {
    WindowFrame.SO_FAR: WindowFrame.BEFORE,
    WindowFrame.BEFORE: WindowFrame.BEFORE,
    WindowFrame.AFTER: WindowFrame.AFTER,
    WindowFrame.NEXT: WindowFrame.AFTER,
    WindowFrame.ALL: WindowFrame.ALL,
}


@dataclass(frozen=True)
class Measure:
    """An aggregate of the non-null values in a row's window frame; null if there are none."""

    value: Column
    fold: Reducer
    reach: WindowFrame

    def over(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Return the measure as a window expression.

        Sliding frames are avoided because Spark recomputes a frame for each row once rows leave it.
        """
        start = Window.unboundedPreceding
        if self.reach is WindowFrame.NEXT:
            return F.lead(self.value).over(window.orderBy(*order))
        if self.reach is WindowFrame.AFTER:
            frame = window.orderBy(*map(F.desc, order)).rowsBetween(start, -1)
        else:
            frame_ends = {
                WindowFrame.BEFORE: -1,
                WindowFrame.SO_FAR: 0,
                WindowFrame.ALL: Window.unboundedFollowing,
            }
            frame = window.orderBy(*order).rowsBetween(start, frame_ends[self.reach])
        return self.fold.reduce(self.value).over(frame)

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate for one slice."""
        if self.fold is not _NEAREST:
            return self.fold.reduce(self.value)
        agg_func = (
            F.max_by if _CARRY_FRAMES[self.reach] is WindowFrame.BEFORE else F.min_by
        )
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def carry(self, slice_aggregate: Column) -> Column:
        """Return the other slices' contribution, as a window over the per-slice aggregates."""
        carry_measure = Measure(slice_aggregate, self.fold, _CARRY_FRAMES[self.reach])
        return carry_measure.over(Window.partitionBy(CUT_GROUP_COLUMN), [SLICE_COLUMN])

    def with_carry(self, within_slice: Column, carry: Column) -> Column:
        if self.reach is WindowFrame.ALL:
            return F.coalesce(carry, within_slice)
        return self.fold.combine(within_slice, carry)


def window_sum(value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return Measure(as_column(value), _SUM, frame)


def count(frame: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return window_sum(F.lit(1), frame)


def window_max(value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return Measure(as_column(value), _MAX, frame)


def window_min(value: ColumnOrName, frame: WindowFrame = WindowFrame.SO_FAR) -> Measure:
    return Measure(as_column(value), _MIN, frame)


def latest(value: ColumnOrName) -> Measure:
    """Return the last non-null value up to and including the current row."""
    return Measure(as_column(value), _NEAREST, WindowFrame.SO_FAR)


def previous_non_null(value: ColumnOrName) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure(as_column(value), _NEAREST, WindowFrame.BEFORE)


def next_value(value: ColumnOrName) -> Measure:
    """Return the next row's value, which must never be null; wrap nullable values in a struct."""
    return Measure(as_column(value), _NEAREST, WindowFrame.NEXT)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on the ``by`` columns and sorted ascending on the ``order`` columns.

    Successive scans and filters share one shuffle. If ``n_tasks`` is set, that shuffle is still
    pending and will use ``n_tasks`` partitions.
    """

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None
    n_tasks: int | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``rows``, sampling their keys to find skewed groups that need splitting.

        If ``rows`` is expensive to compute, pass ``sized_like``, a cheaper DataFrame with similar
        keys to sample instead, such as the input of an aggregation. Split groups are read twice,
        so in that case ``rows`` is checkpointed if any group is split.
        """
        sample = KeySample.of(
            [rows if sized_like is None else sized_like], [*by, *order]
        )
        boundaries = sample.cuts(by, order)
        if boundaries and sized_like is not None:
            rows = checkpoint(rows)
        return cls.cut_at(boundaries, rows, by, order, sum(sample.sizes))

    @classmethod
    def cut_at(
        cls,
        boundaries: SliceBoundaries | None,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        n_rows: int,
    ) -> OrderedGroups:
        """Group ``rows`` using precomputed slice boundaries; ``n_rows`` may be an estimate."""
        n_tasks = estimate_sort_tasks(rows.sparkSession, n_rows)
        return cls(
            boundaries.assign_slices(rows) if boundaries else rows,
            by,
            order,
            boundaries,
            n_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(CUT_GROUP_COLUMN, SLICE_COLUMN)

    @property
    def slice_key(self) -> list[str]:
        """The columns of ``sliced`` that identify a slice."""
        return (
            [*self.by, CUT_GROUP_COLUMN, SLICE_COLUMN] if self.cuts else list(self.by)
        )

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def scan(self, **measures: Measure) -> OrderedGroups:
        """Add or replace one column for each measure."""
        slice_window = Window.partitionBy(*self.slice_key)
        windowed_df = self._dealt().withColumns(
            {
                name: measure.over(slice_window, self.order)
                for name, measure in measures.items()
            }
        )
        if self.cuts:
            combined_columns = {
                name: measure.with_carry(F.col(name), F.col("_carry")[name])
                for name, measure in measures.items()
            }
            carries_df = F.broadcast(self._carries(measures))
            windowed_df = windowed_df.join(
                carries_df, [CUT_GROUP_COLUMN, SLICE_COLUMN], "left"
            )
            windowed_df = windowed_df.withColumns(combined_columns).drop("_carry")
        return replace(self, sliced=windowed_df, n_tasks=None)

    def _dealt(self) -> DataFrame:
        """Repartition into ``n_tasks`` partitions, keeping each slice in a single partition.

        Hash partitioning spreads small groups evenly but can put several large ones in one task.
        Range partitioning balances row counts, so a task exceeds its share by about one slice at
        most. It needs an extra sampling pass, so it is used only when groups have been split.
        """
        if not self.n_tasks:
            return self.sliced
        repartition = (
            self.sliced.repartitionByRange if self.cuts else self.sliced.repartition
        )
        return repartition(self.n_tasks, *self.slice_key)

    def _carries(self, measures: dict[str, Measure]) -> DataFrame:
        """Return one row per slice of each split group, with the carry from its other slices."""
        # This filter lets the optimizer prune an input that has no values, such as a join's probes.
        has_value = any_of(measure.value.isNotNull() for measure in measures.values())
        carry_columns = (
            measure.carry(F.col(name)).alias(name) for name, measure in measures.items()
        )
        return (
            self.sliced.where(F.col(CUT_GROUP_COLUMN).isNotNull() & has_value)
            .groupBy(CUT_GROUP_COLUMN, SLICE_COLUMN)
            .agg(
                *(
                    measure.of_slice(self.order).alias(name)
                    for name, measure in measures.items()
                )
            )
            .join(self.cuts.slices(), [CUT_GROUP_COLUMN, SLICE_COLUMN], "right")
            .select(
                CUT_GROUP_COLUMN, SLICE_COLUMN, F.struct(*carry_columns).alias("_carry")
            )
        )


def scan(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure to ``rows``, computed over its ordered groups."""
    return OrderedGroups.of(rows, by, order).scan(**measures).rows
