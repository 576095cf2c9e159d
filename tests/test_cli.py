"""End-to-end CLI tests, from landing files to reports. The malformed line is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.market import MONDAY, write_landing_file, make_quote, make_trade
from tickloom import cli
from tickloom.catalog import QUERIES


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    versions = make_trade("10:00", 9.0, arrived="11:00"), make_trade(
        "10:00", 8.0, arrived="12:00"
    )
    write_landing_file(
        landing_dir,
        f"csv/{MONDAY}/X/a.txt",
        *versions,
        make_quote("10:01", 12.0, 11.0),
        "junk",
    )
    cli.main(["daily-run", "--landing", str(landing_dir), "--archive", archive_dir])
    cli.main(["compact", "--archive", archive_dir])
    return archive_dir


@pytest.mark.parametrize(
    ("command", "subfolder", "column", "expected"),
    [
        (["query", "--name", "daily_symbol_summary"], "", "last_pr", [8.0]),
        (["sql", "--statement", "FROM quote_movement"], "", "last_trade_pr", [8.0]),
        (["as-known-at", "--cutoff", f"{MONDAY}T11:30"], "", "trade_pr", [9.0]),
        (
            [
                "versions",
                "--trade-date",
                str(MONDAY),
                "--symbol",
                "AAA",
                "--numbers",
                "1",
            ],
            "",
            "is_latest",
            [False, True, True],
        ),
        (["validate"], "outcome=quarantined", "violations", ["crossed_quote"]),
        (["follow-lake", "--stream", "feed-health"], "table/0", "n_trades", [0, 1, 1]),
    ],
)
def test_command_returns_expected_output_after_daily_run(
    archive, tmp_path, command, subfolder, column, expected
):
    cli.main([*command, "--archive", archive, "--output", str(tmp_path / "result")])
    assert (
        sorted(pq.read_table(tmp_path / "result" / subfolder)[column].to_pylist())
        == expected
    )


def test_heartbeat_flushes_last_quote_in_stream(archive, tmp_path):
    heartbeat_args = ["--heartbeats", str(tmp_path / "heartbeats")]
    follow_args = [
        "follow-quotes",
        *heartbeat_args,
        "--output",
        str(tmp_path / "result"),
    ]
    for name in ("trades", "quotes"):
        follow_args += [f"--{name}", f"{archive}/eod_{name}.parquet"]
    cli.main(follow_args)
    cli.main(["heartbeat", *heartbeat_args, "--cutoff", f"{MONDAY}T18:00"])
    cli.main(follow_args)
    assert pq.read_table(tmp_path / "result" / "table")[
        "last_trade_pr"
    ].to_pylist() == [8.0]


def test_status_shows_last_load_and_all_stages(archive, capsys):
    cli.main(["status", "--archive", archive])
    load_line, *stage_lines = capsys.readouterr().out.splitlines()
    assert load_line == "last load: 1 files, 4 lines, 1 bad"
    assert [line.split()[1:] for line in stage_lines] == [
        [stage, "success"] for stage in ("ingest", "end_of_day_load", "publish")
    ]


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(QUERIES)


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["query", "--archive", "anywhere", "--name", "nothing"]
        )
