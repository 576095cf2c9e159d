"""Pipeline that turns raw documents into a tokenised training mixture using ``tickloom.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory,
and processes the full output of the previous stage. All stages except the last return only the
columns of ``documents``. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.line_templates import drop_recurring_lines
from tickloom.llm.mixing import calibrate
from tickloom.llm.queries import VOCABULARY_FILE, read_training_labels, with_digests
from tickloom.llm.topics import with_topics
from tickloom.llm.toxicity import drop_toxic, fit_toxicity
from tickloom.runtime.scratch import working_tables, written


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first text containing them and update ``n_chars``.

    Documents with only boilerplate are dropped. Texts that were already null or empty are kept.
    """
    stripped = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    is_unchanged = F.col("n_lines_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained = stripped.where(is_unchanged | F.col("text").rlike(r"\S"))
    return retained.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Blank texts are not grouped."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category. Texts without words are sampled like any other.
    """
    docs_with_topics = written(with_topics(docs.select(*DOCUMENT_COLUMNS)))
    return calibrate(docs_with_topics).where("sampled").select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``packed_ids`` with verification digests. Null text yields no ids."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY_FILE)
    # Materialising caps the Arrow batch size in bytes, which matters as each expands into ids.
    return with_digests(written(bpe.encode(docs, vocabulary)), vocabulary, "packed_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_tables(spark) as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))
