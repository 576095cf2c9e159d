"""Unions and skew-tolerant equi-joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of
from tickloom.runtime.scratch import checkpoint
from tickloom.settings import MAX_BROADCAST_BYTES

_BYTES_PER_FIELD = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Scan a flat table and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(lookup_df.columns))
    for name, dtype in lookup_df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    n_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return n_bytes <= MAX_BROADCAST_BYTES.get(lookup_df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a flat lookup table and mark it for broadcast if it is within the threshold.

    Deciding before the join avoids shuffling the large side. Larger lookups fall back to a
    sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    lookup_df = checkpoint(lookup_df)
    return (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Left-join a flat lookup table, choosing the strategy as in :func:`broadcast_if_small`.

    If ``df`` is sorted within partitions by ``sort_columns``, so is the result. A broadcast join
    preserves row order, so only the sort-merge join needs a re-sort.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    joined_df = df.join(lookup_df.hint("merge"), list(join_keys), "left")
    return joined_df.sortWithinPartitions(*sort_columns) if sort_columns else joined_df


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns of ``df``."""
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, group_keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; null keys form groups too.

    Unlike a window, this aggregates map-side before the shuffle and joins the result back. AQE can
    split a skewed join, so this also handles a very large group of identical rows.
    """
    aggregated_df = df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(df, aggregated_df, group_keys)
