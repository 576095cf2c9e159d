"""As-of and time-range joins that never materialise matching row pairs.

Each operator unions the left side (probes) with the right side (events) and applies window
functions to the result, so it costs a sort regardless of how many events a probe matches.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import duration_to_micros, to_micros
from tickloom.operators.joins import union_by_name
from tickloom.operators.ordered import Measure, OrderedGroups, WindowFrame
from tickloom.operators.slices import KeySample
from tickloom.runtime.scratch import checkpoint

# The role breaks ties between rows at the same position: a probe sorts after early events and
# before late ones, and a leading probe sorts before both.
_ROLE_COLUMN = "_role"
_LEADING_PROBE, _EARLY, _PROBE, _LATE = range(4)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    strict: bool = False,
    sample: KeySample | None = None,
    **measures: Measure,
) -> OrderedGroups:
    """For each probe, aggregate the events in its group at or before it.

    Probes and events are compared on the first column of ``order``; ``strict`` excludes exact
    matches. The remaining columns break ties between events. Every probe is returned once, and
    the result can be scanned again without another shuffle.

    If the events are expensive to compute, pass a key ``sample`` of both sides for skew detection.
    If it reveals skewed groups, the events are checkpointed to avoid computing them twice.
    """
    position_column, *tie_breakers = order
    probe_role = F.lit(_PROBE)
    event_role = F.lit(_LATE if strict else _EARLY)
    tagged_events = events.select(
        *by,
        *order,
        event_role.alias(_ROLE_COLUMN),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )
    tagged_probes = probes.withColumn(_ROLE_COLUMN, probe_role)
    merged_order = [position_column, _ROLE_COLUMN, *tie_breakers]
    if sample is None:
        sample = KeySample.of([tagged_probes, tagged_events], [*by, *merged_order])
        boundaries = sample.cuts(by, merged_order)
    else:
        tagged_samples = [
            df.withColumn(_ROLE_COLUMN, role)
            for df, role in zip(sample.parts, (probe_role, event_role))
        ]
        boundaries = replace(sample, parts=tagged_samples).cuts(by, merged_order)
        tagged_events = checkpoint(tagged_events) if boundaries else tagged_events
    aggregated = (
        OrderedGroups.cut_at(
            boundaries,
            union_by_name([tagged_probes, tagged_events]),
            by,
            merged_order,
            sum(sample.sizes),
        )
        .scan(
            **{
                name: replace(measure, value=F.col(name))
                for name, measure in measures.items()
            }
        )
        .where(F.col(_ROLE_COLUMN) == _PROBE)
    )
    return replace(aggregated, sliced=aggregated.sliced.drop(_ROLE_COLUMN), order=order)


def aggregate_over_span(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    *,
    start: timedelta,
    end: timedelta = timedelta(0),
    sample: KeySample | None = None,
    **measures: Measure,
) -> DataFrame:
    """For each probe, compute sums, minima and maxima over its group's events in a time span.

    The span runs from ``start`` to ``end`` after the probe's ``event_tm``, inclusive. Time is
    divided into blocks as long as the span, so any span is a suffix of one block plus a prefix of
    the next. Each event produces an entry row at its own time and an exit row one block later:
    the prefix aggregates the preceding entries and the suffix the following exits. Nothing is
    subtracted, so a NaN or an outlier price affects only the spans that contain it.

    If probes and events have the same keys, pass a ``sample`` of them to avoid resampling.
    """
    if start >= end:
        raise ValueError(f"a span must start before it ends, got {start} to {end}")
    block_micros = duration_to_micros(end - start)
    role = F.col(_ROLE_COLUMN)
    position = F.col("_position")

    tagged_probes = probes.withColumns(
        {
            _ROLE_COLUMN: F.lit(_PROBE),
            "_position": to_micros("event_tm") + duration_to_micros(end),
        }
    )
    entries = _prepare_events(events, by, measures)
    exits = entries.withColumns(
        {_ROLE_COLUMN: F.lit(_LATE), "_position": position + block_micros}
    )

    prefix_measures = {}
    suffix_measures = {}
    span_columns = {}
    for name, measure in measures.items():
        prefix_column = f"_head_{name}"
        suffix_column = f"_tail_{name}"
        prefix_measures[prefix_column] = Measure(
            F.when(role == _EARLY, F.col(name)), measure.fold, WindowFrame.SO_FAR
        )
        suffix_measures[suffix_column] = Measure(
            F.when(role == _LATE, F.col(name)), measure.fold, WindowFrame.AFTER
        )
        span_columns[name] = measure.fold.combine(
            F.col(prefix_column), F.col(suffix_column)
        )

    def replicate_per_role(keys_df: DataFrame) -> DataFrame:
        event_micros = to_micros("event_tm")
        offsets = {_PROBE: duration_to_micros(end), _EARLY: 0, _LATE: block_micros}
        return union_by_name(
            keys_df.withColumns(
                {_ROLE_COLUMN: F.lit(role_id), "_position": event_micros + offset}
            )
            for role_id, offset in offsets.items()
        )

    dfs = [tagged_probes, entries, exits]
    blocks = _group_by_time_block(
        dfs, by, block_micros, sample and sample.map(replicate_per_role, len(dfs))
    )
    aggregated = (
        blocks.scan(**prefix_measures)
        .where(role != _EARLY)
        .scan(**suffix_measures)
        .where(role == _PROBE)
    )
    return aggregated.rows.withColumns(span_columns).select(*probes.columns, *measures)


def aggregate_before_and_after(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    horizon: timedelta,
    **measures: Measure,
) -> DataFrame:
    """For each probe, compute sums, minima and maxima over its group's events within ``horizon``.

    ``<name>_before`` covers earlier events and ``<name>_after`` those at the same time or later.
    Probes must be distinct. This uses the same time blocks as :func:`aggregate_over_span`, but
    replicates each probe, at its own time and at both ends of its range, which is cheaper when
    events far outnumber probes.
    """
    block_micros = duration_to_micros(horizon)
    block_offset = F.col("_mark")
    position = F.col("_position")
    # Only the last probe copy sorts after the events at its position, making both ends inclusive.
    tagged_probes = probes.withColumn(
        "_mark", F.explode(F.lit([-1, 0, 1]))
    ).withColumns(
        {
            _ROLE_COLUMN: F.when(block_offset < 1, _LEADING_PROBE).otherwise(_PROBE),
            "_position": to_micros("event_tm")
            + block_offset.cast("long") * block_micros,
        }
    )
    tagged_events = _prepare_events(events, by, measures)

    prefix_measures = {}
    suffix_measures = {}
    aggregates = []
    for name, measure in measures.items():
        prefix_column = f"_head_{name}"
        suffix_column = f"_tail_{name}"
        prefix_measures[prefix_column] = Measure(
            F.col(name), measure.fold, WindowFrame.SO_FAR
        )
        suffix_measures[suffix_column] = Measure(
            F.col(name), measure.fold, WindowFrame.AFTER
        )
        for side, start_offset in (("before", -1), ("after", 0)):
            partial = F.when(block_offset == start_offset, F.col(suffix_column)).when(
                block_offset == start_offset + 1, F.col(prefix_column)
            )
            aggregates.append(measure.fold.reduce(partial).alias(f"{name}_{side}"))
    aggregated = _group_by_time_block(
        [tagged_probes, tagged_events], by, block_micros
    ).scan(**prefix_measures, **suffix_measures)
    return (
        aggregated.rows.where(block_offset.isNotNull())
        .groupBy(*probes.columns)
        .agg(*aggregates)
    )


def _prepare_events(
    events: DataFrame, by: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    return events.select(
        *by,
        "event_seq_nb",
        F.lit(_EARLY).alias(_ROLE_COLUMN),
        to_micros("event_tm").alias("_position"),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )


def _group_by_time_block(
    dfs: Sequence[DataFrame],
    by: Sequence[str],
    block_micros: int,
    sample: KeySample | None = None,
) -> OrderedGroups:
    """Union ``dfs``, group by time block and ``by``, and order by position and role."""
    block_start = F.col("_position") - F.pmod("_position", F.lit(block_micros))
    dfs = [df.withColumn("_block", block_start) for df in dfs]
    # The sequence number is in the sort key only so that a skewed timestamp can be split.
    group_key = ["_block", *by]
    order = ["_position", _ROLE_COLUMN, "event_seq_nb"]
    if sample is None:
        sample = KeySample.of(dfs, [*group_key, *order])
    else:
        sample = sample.map(lambda df: df.withColumn("_block", block_start))
    boundaries = sample.cuts(group_key, order)
    return OrderedGroups.cut_at(
        boundaries, union_by_name(dfs), group_key, order, sum(sample.sizes)
    )
