"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "an", "el")
INSULTS = ("grobnik", "snarfle", "wretchet", "blagard")

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "label",
    "text_key",
    "words",
    "node",
    "position",
    "cell",
    "ids",
    "rank",
)

Row = tuple[int | None, str | None]


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, replacements: Iterable[str]) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for word in replacements:
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return null, empty, blank, long and duplicate texts, a null id, and an id with two texts."""
    texts = [
        None,
        "",
        " \n\t ",
        "!?",
        "one",
        "naïve 漢字 🙂 text",
        generate_text(1, 60_000),
    ]
    rows: list[Row] = list(enumerate(texts, first_id))
    duplicate = (first_id + 20, generate_text(2, 30))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 20, generate_text(3, 30)),
        (None, generate_text(4, 30)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a corpus from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def is_jvm_only_plan(plan: str) -> bool:
    return not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
