"""Tests for the corpus queries, run against the sample tables."""

import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import tickloom
from tests.compare import compute_roc_auc, assert_same_rows
from tickloom.llm import definitions, queries


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


def get_holdout_rows(result_df, folder, table_name, fold, of):
    rows = result_df.toArrow().to_pandas()
    assert sorted(rows.doc_id) == sorted(
        pd.read_parquet(f"{folder}/documents.parquet").doc_id
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % of == fold for n in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    return rows[rows.held_out].merge(pd.read_parquet(f"{folder}/{table_name}.parquet"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, definitions.NEAR_DUPLICATE_COMPONENTS),
        (queries.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
    ],
    ids=["components", "nearest"],
)
def test_query_matches_sql_definition(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        assert_same_rows(query(spark, folder), connection.sql(statement).fetchall())


def test_quality_accuracy_on_holdout_set(spark, folder):
    rows = get_holdout_rows(
        queries.quality_scores(spark, folder), folder, "labels", 0, of=5
    )
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_toxicity_accuracy_and_auc_on_holdout_set(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    rows = get_holdout_rows(
        queries.toxicity_scores(spark, folder), folder, "labels", 0, of=5
    )
    assert (rows.predicted == rows.toxic).mean() > 0.98
    assert compute_roc_auc(rows.toxic == 1, rows.score) > 0.95


def test_language_accuracy_on_holdout_set(spark, folder):
    rows = get_holdout_rows(
        queries.language_predictions(spark, folder), folder, "documents", 1, of=3
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_training_labels_exclude_holdout_set(spark, folder):
    doc_ids = [
        row.doc_id for row in queries.read_training_labels(spark, folder).collect()
    ]
    assert doc_ids and all(zlib.crc32(b"%d" % doc_id) % 5 for doc_id in doc_ids)


def test_pseudonymisation_warns_when_secret_is_not_configured(spark, folder):
    with pytest.warns(UserWarning, match=queries.SECRET_CONFIG_KEY):
        assert (
            not queries.pseudonymised_documents(spark, folder)
            .where("n_replaced > 0")
            .isEmpty()
        )


def test_models_run_on_executors_that_cannot_import_the_library(data_folder, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tickloom.__file__).parents[1])!r})
from tickloom.llm import queries
from tickloom.settings import start_session
settings = {{"spark.master": "local[2]", "spark.checkpoint.dir": {str(tmp_path)!r}}}
spark = start_session("apart", settings | {{"spark.sql.shuffle.partitions": "2"}})
for query in (queries.language_predictions, queries.token_digests):
    assert query(spark, {str(data_folder / "sf0.001")!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
