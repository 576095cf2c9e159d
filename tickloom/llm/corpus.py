"""Shared helpers for corpus operators: table readers, text join keys and bounded sampling."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its code, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    A separate column is not enough: the optimizer may inline its expression into a lambda, where
    it is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def text_key(text: ColumnOrName) -> Column:
    """Hash text to a 16-byte join key. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def hash_to_uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: ColumnOrName) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``keys``. Smaller inputs are returned in full."""
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(hash_to_uniform(*keys) < fraction)
        .orderBy(hash_to_uniform(*keys))
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text, label`` for a sample of at most ``max_rows`` document ids in ``labels_df``.

    Labels other than 0 and 1 are ignored. An id with both labels is assigned 1.
    """
    valid_labels_df = labels_df.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels_df = F.broadcast(bounded_sample(doc_labels_df, max_rows, "doc_id"))
    texts_df = docs_df.select("doc_id", null_to_empty("text").alias("text"))
    return texts_df.join(sampled_labels_df, "doc_id").select("text", "label")
