"""Tests for status journals, the shared checkpoint folder and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickloom.runtime.concurrency import map_concurrently
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.journal import FAILED, SUCCESS, Journal
from tickloom.runtime.scratch import (
    CHECKPOINT_CONFIG_KEY,
    new_workspace,
    get_checkpoint_folder,
    staged,
)


def test_journal_persists_final_status_of_each_step(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.track("first", rows=3):
        pass
    with pytest.raises(KeyError), journal.track("second"):
        raise KeyError("lost")

    first, second = Journal(spark, str(tmp_path)).latest().values()
    assert (first.status, first.details) == (SUCCESS, {"rows": 3})
    assert (second.status, second.details) == (FAILED, {"error": "KeyError: 'lost'"})


def test_reopening_long_journal_reads_few_files(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path))
    for run_id in range(100):
        journal.record(f"step {run_id % 7}" if run_id else "once", SUCCESS, run=run_id)
    read_calls = []
    original_read = HadoopFileSystem.read_text
    monkeypatch.setattr(
        HadoopFileSystem,
        "read_text",
        lambda *args: read_calls.append(args) or original_read(*args),
    )

    reopened = Journal(spark, str(tmp_path))
    assert [entry.details["run"] for entry in reopened.entries] == [0, *range(93, 100)]
    assert len(read_calls) == 3 and reopened.record("next", SUCCESS).number == 101


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.record("load", SUCCESS)
    with pytest.raises(FileExistsError):
        second_writer.record("load", SUCCESS)


def test_workspace_uses_configured_checkpoint_folder(spark):
    assert new_workspace(spark, "trial").startswith(
        spark.conf.get(CHECKPOINT_CONFIG_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_folder_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONFIG_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(5)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 5
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            [0, 1],
            lambda divisor: results.append(spark.range(3 // divisor).count()),
        )
    assert results == [3]
