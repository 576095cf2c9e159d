"""Row-count reconciliation checks that a job runs before marking its output complete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_DIFFERENCES_SHOWN = 5


class RowCountError(RuntimeError):
    """Raised when a job's output row counts do not match those expected from its input."""


def require_same_counts(
    expected: DataFrame, written: DataFrame, by: Sequence[str]
) -> None:
    """Raise :class:`RowCountError` if expected and written row counts differ in any group."""
    count_deltas = expected.select(*by, F.lit(-1).alias("surplus")).unionByName(
        written.select(*by, F.lit(1).alias("surplus"))
    )
    mismatched_df = (
        count_deltas.groupBy(*by)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
    )
    if differences := mismatched_df.take(_MAX_DIFFERENCES_SHOWN):
        raise RowCountError(f"written and expected row counts differ: {differences}")
