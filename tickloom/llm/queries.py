"""Corpus operators with production parameters, exposed as functions of ``(spark, folder)``.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding). Ids are split into folds and models train
on all but one. That fold's rows are marked ``held_out`` so accuracy can be measured on the output.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, toxicity
from tickloom.llm.corpus import read_table
from tickloom.llm.jaccard_join import find_near_duplicate_groups
from tickloom.llm.language_id import fit_language_model, identify_languages
from tickloom.llm.line_templates import drop_recurring_lines
from tickloom.llm.mixing import calibrate
from tickloom.llm.pivot_search import PivotIndex, quantise
from tickloom.llm.pseudonyms import pseudonymise
from tickloom.llm.quality_rules import fit_quality, score_quality
from tickloom.llm.topics import with_topics
from tickloom.runtime.scratch import written

VOCABULARY_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3

# Spark redacts config entries with "secret" in their key from its logs.
SECRET_CONFIG_KEY = "spark.tickloom.pseudonymSecret"
_TRIAL_SECRET = "public key for trial runs"


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in five or more distinct texts."""
    docs_df = read_table(spark, folder, "documents")
    return drop_recurring_lines(docs_df.select("doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a sparse rule ensemble."""
    docs_df = read_table(spark, folder, "documents")
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, read_training_labels(spark, folder))
    )
    return scored_df.select(*_prediction_columns(QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages."""
    docs_df = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs_df, read_training_labels(spark, folder))
    return toxicity.score_toxicity(docs_df, model).select(
        *_prediction_columns(toxicity.THRESHOLD), "passages"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a near-duplicate group (five-word shingles, Jaccard threshold 0.75)."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document, keyed by the secret in the session config."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, _TRIAL_SECRET)
    if secret == _TRIAL_SECRET:
        warnings.warn(
            f"anyone can undo these pseudonyms: set {SECRET_CONFIG_KEY}", stacklevel=2
        )
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs_df, secret.encode()).withColumn(
        "n_replaced", F.size("spans")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    encoded_df = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    # Writing caps Arrow batch size in bytes, which matters as each batch expands into ids and text.
    return written(with_digests(encoded_df, vocabulary))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language by cross-parsing against samples of labelled documents."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampling probabilities and outcomes that rebalance sources, languages and topics."""
    topics_df = with_topics(read_table(spark, folder, "documents"))
    return calibrate(
        written(topics_df.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth id, find the top five other embeddings by quantised inner product."""
    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = written(
        embeddings_df.select("vec_id", quantise("embedding").alias("vector"))
    )
    queries_df = vectors_df.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors_df).search(queries_df, k=5, skip_own=True)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").where(~_in_fold(0, of=5))


def with_digests(
    encoded_df: DataFrame, vocabulary: bpe.Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Decode ``bpe.encode`` output; return token counts, id and text digests, and ``passthrough_cols``."""
    n_tokens = (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens")
    ids_digest = F.sha2("packed_ids", 256).alias("ids_sha256")
    decoded_df = bpe.decode(
        encoded_df.select("doc_id", n_tokens, ids_digest, "ids", *passthrough_cols),
        vocabulary,
    )
    text_digest = F.sha2("text", 256).alias("decoded_sha256")
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", text_digest, *passthrough_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test if ``doc_id`` hashes to ``fold``. Null ids give null: neither training nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted]
