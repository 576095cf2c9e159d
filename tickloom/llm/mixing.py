"""Sample a corpus so that its token counts match several target marginal distributions at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the contingency table
of token counts by source, language and topic to each margin in turn. Each cell's scaling factor,
capped at 1, becomes the sampling probability of its documents.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import hash_to_uniform
from tickloom.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    union_by_name,
    with_group_aggregates,
)
from tickloom.runtime.scratch import staged, working_tables
from tickloom.settings import MAX_TASK_CELLS

_MAX_SWEEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of ``column``, treating null as its own value.

    ``shares`` maps each value to a relative weight; omitted values are not sampled. If it is not
    set, each value is weighted by its token count raised to the power ``flattening``.
    """

    column: str
    shares: Mapping[object, float] | None = None
    flattening: float = 0.5

    def __post_init__(self):
        if self.shares is not None and not all(
            0 <= x < np.inf for x in self.shares.values()
        ):
            raise ValueError("shares must be finite and not negative")


MARGINS = (Margin("source"), Margin("lang"), Margin("topic"))


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = 0.5,
    seed: int = 0,
    max_cells: int | None = None,
) -> DataFrame:
    """Add or replace the sampling ``probability`` and the ``sampled`` flag on each row.

    The expected sample size is ``token_share`` of the total ``n_tokens``. Sampling is without
    replacement: a value with too few tokens is included in full, and its shortfall is redistributed
    to the other values. If margins conflict, later ones take precedence; use
    :func:`build_mixture_report` to inspect the result.

    Null or negative ``n_tokens`` count as 0, and those rows are sampled at their cell's rate. The
    random draw depends only on ``doc_id``, ``n_tokens`` and ``seed``, so duplicate rows share it.
    Other columns are preserved, and empty input gives an empty result. Every value has its own
    target. A contingency table too large to process in memory is raked with joins, which runs many
    more Spark jobs; set ``max_cells`` to raise ``ValueError`` above that many cells instead.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    spark = docs.sparkSession
    keys = {
        f"value_{n}": F.col("row")[margin.column] for n, margin in enumerate(margins)
    }
    rows = docs.select(F.struct("*").alias("row")).withColumns(keys)
    tokens = F.sum(F.greatest("row.n_tokens", F.lit(0))).cast("double").alias("tokens")
    with working_tables(spark) as save:
        counts = rows.groupBy(*keys).agg(tokens)
        counts = save(counts.withColumn("cell", F.monotonically_increasing_id()))
        n_cells = counts.count()
        if max_cells is not None and n_cells > max_cells:
            raise ValueError(f"the margins have over {max_cells} cells")
        cells = _with_targets(counts, margins)
        if n_cells * len(cells.columns) <= MAX_TASK_CELLS.get(spark):
            raked = _rake_in_memory(
                cells.orderBy(*keys).drop(*keys), len(margins), token_share
            )
        else:
            raked = _rake_distributed(
                save(cells.drop(*keys)), len(margins), token_share, save
            )
        probabilities = broadcast_if_small(
            counts.join(raked, "cell").select(*keys, "chance")
        )

    is_sampled = hash_to_uniform("row.doc_id", "row.n_tokens", F.lit(seed)) < F.col(
        "chance"
    )
    row = (
        F.col("row")
        .withField("probability", F.col("chance"))
        .withField("sampled", is_sampled)
    )
    joined = join_null_safe(rows, probabilities, list(keys), "left")
    return joined.select(row.alias("row")).select("row.*")


def build_mixture_report(
    calibrated: DataFrame, margins: Sequence[Margin] = MARGINS
) -> DataFrame:
    """Return the total, expected and sampled token counts for each value of each margin."""
    tokens = F.greatest("n_tokens", F.lit(0))
    return union_by_name(
        calibrated.groupBy(
            F.lit(margin.column).alias("margin"),
            F.col(margin.column).cast("string").alias("value"),
        ).agg(
            F.sum(tokens).alias("tokens"),
            F.sum(tokens * F.col("probability")).alias("expected_tokens"),
            F.sum(tokens * F.col("sampled").cast("int")).alias("sampled_tokens"),
        )
        for margin in margins
    )


def rake(
    tokens: np.ndarray,
    codes: np.ndarray,
    weights: Sequence[np.ndarray],
    token_share: float,
) -> np.ndarray:
    """Return each cell's sampling probability. ``codes[m]`` holds its index into ``weights[m]``."""
    if not tokens.any():
        return np.full(len(tokens), token_share)
    has_tokens = [
        np.bincount(code, tokens, len(w)) > 0 for code, w in zip(codes, weights)
    ]
    excluded = [
        ((w == 0) & mask)[code] for code, w, mask in zip(codes, weights, has_tokens)
    ]
    factor = np.where(np.any(excluded, axis=0), 0.0, token_share)
    caps = [
        np.bincount(code, tokens * (factor > 0), len(w))
        for code, w in zip(codes, weights)
    ]
    targets = [
        _allocate_capped_budget(w, cap, token_share * tokens.sum())
        for w, cap in zip(weights, caps)
    ]
    for _ in range(_MAX_SWEEPS):
        prev_factor = factor
        for code, target in zip(codes, targets):
            expected = np.bincount(code, tokens * np.minimum(factor, 1), len(target))
            ratio = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            factor = np.minimum(factor * ratio[code], 1e100)
        if np.allclose(factor, prev_factor, rtol=_TOLERANCE, atol=0):
            break
    return np.minimum(factor, 1)


def _allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    targets = np.zeros(len(weights))
    active = (weights > 0) & (caps > 0)
    while active.any():
        targets[active] = (
            (budget - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        active &= ~exceeds_cap
    return targets


def _with_targets(counts: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    """For each margin ``n``, encode ``value_n`` as ``code_n`` and add its target ``weight_n``."""
    cells = counts
    for n, margin in enumerate(margins):
        value = f"value_{n}"
        code = f"code_{n}"
        weight = f"weight_{n}"
        if margin.shares is None:
            targets = counts.groupBy(value).agg(
                F.min("cell").alias(code),
                F.pow(F.sum("tokens"), margin.flattening).alias(weight),
            )
        else:
            value_type = counts.schema[value].dataType.simpleString()
            targets = counts.sparkSession.createDataFrame(
                [
                    (key, index, float(x))
                    for index, (key, x) in enumerate(margin.shares.items())
                ],
                f"{value} {value_type}, {code} long, {weight} double",
            )
        cells = join_null_safe(cells, targets, [value], "left").fillna(
            {code: -1, weight: 0.0}
        )
    return cells


def _rake_in_memory(cells: DataFrame, n_margins: int, token_share: float) -> DataFrame:
    """Run :func:`rake` on the driver to get the sampling probability (``chance``) per ``cell``."""
    table, codes, weights = cells.toArrow(), [], []
    for n in range(n_margins):
        code = (
            table[f"code_{n}"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        codes.append(code)
        weights.append(
            table[f"weight_{n}"].to_numpy()[np.unique(code, return_index=True)[1]]
        )
    probs = rake(
        table["tokens"].to_numpy(), np.array(codes), weights, float(token_share)
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "chance": probs})
    )


def _rake_distributed(
    cells: DataFrame,
    n_margins: int,
    token_share: float,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the :func:`rake` algorithm on a DataFrame of any size and return ``cell, chance``."""
    total = cells.agg(F.sum("tokens")).first()[0]
    factor = F.col("factor")
    share = F.lit(float(token_share))
    if not total:
        return cells.select("cell", share.alias("chance"))
    cells = cells.withColumn("factor", share)
    for n in range(n_margins):
        is_excluded = (F.max(f"weight_{n}") == 0) & (F.sum("tokens") > 0)
        cells = with_group_aggregates(cells, [f"code_{n}"], barred=is_excluded)
        cells = cells.withColumn(
            "factor", F.when(F.col("barred"), 0.0).otherwise(factor)
        )
        cells = save(cells.drop("barred"))
    targets = [
        _compute_token_targets(cells, n, token_share * total, save)
        for n in range(n_margins)
    ]
    for n, target in enumerate(targets):
        cells = cells.join(target, f"code_{n}").drop(f"weight_{n}")

    probability = F.least(factor, F.lit(1.0))
    expected = F.sum(F.col("tokens") * probability)
    cells = save(cells)
    with ExitStack() as staging_stack:
        for _ in range(_MAX_SWEEPS):
            cells = cells.withColumn("before", factor)
            for n in range(n_margins):
                ratio = F.when(expected > 0, F.max(f"goal_{n}") / expected).otherwise(
                    1.0
                )
                cells = with_group_aggregates(cells, [f"code_{n}"], ratio=ratio)
                cells = cells.withColumn(
                    "factor", F.least(factor * F.col("ratio"), F.lit(1e100))
                )
                cells = cells.drop("ratio")
            # Delete the previous iteration's staging table as soon as the new one is written.
            with staging_stack.pop_all():
                cells = staging_stack.enter_context(staged(cells))
            delta = F.abs(factor - F.col("before"))
            if cells.where(delta > _TOLERANCE * F.col("before")).isEmpty():
                break
        return save(cells.select("cell", probability.alias("chance")))


def _compute_token_targets(
    cells: DataFrame, n: int, budget: float, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the token target ``goal_n`` per ``code_n``, as in :func:`_allocate_capped_budget`."""
    weight, cap = F.col("weight"), F.col("supply")
    available = F.sum(
        F.when(F.col("factor") > 0, F.col("tokens")).otherwise(0.0)
    ).alias("supply")
    totals = save(
        cells.groupBy(f"code_{n}").agg(F.max(f"weight_{n}").alias("weight"), available)
    )
    scale = 0.0
    while True:
        active = scale * weight < cap
        remaining = budget - F.zeroifnull(F.sum(F.when(~active, cap)))
        next_scale = totals.agg(
            F.try_divide(remaining, F.sum(F.when(active, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return totals.select(
                f"code_{n}", F.least(scale * weight, cap).alias(f"goal_{n}")
            )
        scale = next_scale
