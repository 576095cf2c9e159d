"""Tests for feed parsing. All lines are synthetic, and the malformed ones are intentional."""

import json
import math
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.market import (
    BAD_EVENT,
    at,
    to_feed_fields,
    to_feed_line,
    make_quote,
    make_trade,
    values,
)
from tickloom.schemas import EVENT_SCHEMA
from tickloom.sources.feeds import parse_feed

TRADE = make_trade("09:30:00.5", 75.25)
QUOTE = make_quote("09:30:00.000001")
JSON_TRADE = to_feed_line("json", TRADE)


def make_csv_line(record: dict, **overrides: str) -> str:
    return ",".join(map(str, {**to_feed_fields(record), **overrides}.values()))


def make_json_line(record: dict, **overrides: str) -> str:
    fields = {
        key: json.dumps(value) for key, value in to_feed_fields(record).items()
    } | overrides
    return (
        "{"
        + ",".join(f'"{key}":{raw_value}' for key, raw_value in fields.items())
        + "}"
    )


ACCEPTED_CASES = [
    ("csv", make_csv_line(TRADE), TRADE),
    ("csv", make_csv_line(QUOTE), QUOTE),
    ("json", make_json_line(TRADE, deep="[" * 5_000 + "]" * 5_000), TRADE),
    ("json", make_json_line(TRADE, long="[" + "7" * 5_000 + "]"), TRADE),
    ("csv", make_csv_line(TRADE) + ",1,2,3,4,5", TRADE),
    ("csv", make_csv_line(QUOTE) + "," + "x" * 50_000, QUOTE),
    (
        "csv",
        make_csv_line(TRADE, trade_dt="2025-3-10", event_tm="2025-3-10 9:30:0.5"),
        TRADE,
    ),
    ("csv", make_csv_line(TRADE, event_seq_nb=" +001 ", price=" 7525e-2 "), TRADE),
    ("csv", make_csv_line(TRADE, price="5."), {**TRADE, "trade_pr": 5.0}),
    ("csv", make_csv_line(TRADE, price="-NaN"), {**TRADE, "trade_pr": math.nan}),
    ("csv", make_csv_line(TRADE, price="-iNf"), {**TRADE, "trade_pr": -math.inf}),
    (
        "csv",
        make_csv_line(TRADE, symbol='"é ', exchange=""),
        {**TRADE, "symbol": '"é ', "exchange": ""},
    ),
    ("json", JSON_TRADE, TRADE),
    ("json", make_json_line(QUOTE), QUOTE),
    ("json", f" \t{JSON_TRADE} ", TRADE),
    ("json", json.dumps(dict(reversed(to_feed_fields(QUOTE).items()))), QUOTE),
    ("json", make_json_line(TRADE, size="5", route='"a,b"'), TRADE),
    ("json", make_json_line(TRADE, bid_pr='"x"', more='{"price":1}'), TRADE),
    ("json", make_json_line(TRADE, price="75"), {**TRADE, "trade_pr": 75.0}),
    ("json", JSON_TRADE[:-1] + ', "price": 2}', {**TRADE, "trade_pr": 2.0}),
    ("json", make_json_line(TRADE, symbol=r'"é\"\\\n"'), {**TRADE, "symbol": 'é"\\\n'}),
    ("json", make_json_line(TRADE, symbol='"$1,"'), {**TRADE, "symbol": "$1,"}),
]

REJECTED_CASES = [
    ("csv", "", "blank_line"),
    ("csv", "junk", "malformed_csv"),
    ("csv", make_csv_line(TRADE, event_type="t"), "unknown_record_type"),
    ("csv", make_csv_line(TRADE, trade_dt="2025-02-30"), "unreadable_trade_dt"),
    ("csv", make_csv_line(TRADE, trade_dt=" 2025-03-10"), "unreadable_trade_dt"),
    (
        "csv",
        make_csv_line(TRADE, event_tm="2025-03-10 09:30:00"),
        "unreadable_event_tm",
    ),
    (
        "csv",
        make_csv_line(TRADE, file_tm="2025-03-10 24:00:00.0"),
        "unreadable_arrival_tm",
    ),
    ("csv", make_csv_line(TRADE, event_seq_nb=str(2**31)), "unreadable_event_seq_nb"),
    ("csv", make_csv_line(TRADE, price="1.5d"), "unreadable_trade_pr"),
    ("csv", make_csv_line(QUOTE, bid_size="1.0"), "unreadable_bid_size"),
    ("csv", make_csv_line(QUOTE).rpartition(",")[0], "unreadable_ask_size"),
    ("json", "  ", "blank_line"),
    ("json", make_csv_line(TRADE), "malformed_json"),
    ("json", JSON_TRADE[:-1], "malformed_json"),
    ("json", JSON_TRADE * 2, "malformed_json"),
    ("json", f"{JSON_TRADE},{JSON_TRADE}", "malformed_json"),
    ("json", f"[{JSON_TRADE}]", "malformed_json"),
    ("json", JSON_TRADE.replace('"', "'"), "malformed_json"),
    ("json", make_json_line(TRADE, price="NaN"), "malformed_json"),
    ("json", make_json_line(TRADE, event_seq_nb="01"), "malformed_json"),
    ("json", make_json_line(TRADE, event_type='"X"'), "unknown_record_type"),
    ("json", make_json_line(TRADE, event_type='"Q"'), "unreadable_bid_pr"),
    ("json", make_json_line(TRADE, price='"75.25"'), "unreadable_trade_pr"),
    ("json", make_json_line(TRADE, symbol="7"), "unreadable_symbol"),
    ("json", make_json_line(TRADE, exchange="null"), "unreadable_exchange"),
    ("json", make_json_line(QUOTE, ask_size="1e2"), "unreadable_ask_size"),
    ("json", JSON_TRADE.replace("price", "Price"), "unreadable_trade_pr"),
]


def parse(spark, feed: str, lines: list[str]):
    return parse_feed(spark.createDataFrame(pa.table({"line": lines})), feed)


@pytest.fixture(scope="module")
def parsed(spark) -> dict[tuple[str, str], dict]:
    parsed_rows = {}
    for feed in ("csv", "json"):
        lines = [
            line
            for case_feed, line, _ in ACCEPTED_CASES + REJECTED_CASES
            if case_feed == feed
        ]
        for row in parse(spark, feed, lines).toArrow().to_pylist():
            parsed_rows[feed, row["line"]] = row
    return parsed_rows


@pytest.mark.parametrize(
    ("feed", "line", "event"), ACCEPTED_CASES, ids=range(len(ACCEPTED_CASES))
)
def test_valid_line_parses_to_expected_event(parsed, feed, line, event):
    assert parsed[feed, line]["reject_reason"] is None
    assert_same_rows(values([parsed[feed, line]]), values([event]))


@pytest.mark.parametrize(
    ("feed", "line", "reason"), REJECTED_CASES, ids=range(len(REJECTED_CASES))
)
def test_invalid_line_parses_to_bad_event_with_reject_reason(
    parsed, feed, line, reason
):
    assert parsed[feed, line]["reject_reason"] == reason
    assert values([parsed[feed, line]]) == values([BAD_EVENT])


def test_timestamp_in_dst_gap_is_preserved(spark):
    [row] = parse(
        spark, "csv", [make_csv_line(TRADE, event_tm="2025-03-09 02:30:00.0")]
    ).collect()
    assert (row.event_tm, row.arrival_tm) == (datetime(2025, 3, 9, 2, 30), at("17:00"))


def parse_json_reference(line: str) -> dict:
    def get_typed_field(key: str, *types: type):
        if type(fields[key]) not in types:
            raise TypeError(key)
        return fields[key]

    def get_int32(key: str) -> int:
        if get_typed_field(key, int) not in range(-(2**31), 2**31):
            raise ValueError(key)
        return fields[key]

    def parse_timestamp(key: str, fmt: str = "%Y-%m-%d %H:%M:%S.%f") -> datetime:
        if not re.fullmatch(r"[-\d]+( [:.\d]+)?", get_typed_field(key, str)):
            raise ValueError(key)
        return datetime.strptime(fields[key], fmt)

    try:
        fields = json.loads(line)
        price_keys = {
            "T": {"trade_pr": "price"},
            "Q": {"bid_pr": "bid_pr", "ask_pr": "ask_pr"},
        }
        rec_type = fields["event_type"]
        return {
            "trade_dt": parse_timestamp("trade_dt", "%Y-%m-%d").date(),
            "event_tm": parse_timestamp("event_tm"),
            "arrival_tm": parse_timestamp("file_tm"),
            "event_seq_nb": get_int32("event_seq_nb"),
            **dict.fromkeys(("rec_type", "partition"), rec_type),
            **{key: get_typed_field(key, str) for key in ("symbol", "exchange")},
            **{
                name: float(get_typed_field(key, int, float))
                for name, key in price_keys[rec_type].items()
            },
            **{
                key: get_int32(key)
                for key in ("bid_size", "ask_size")
                if rec_type == "Q"
            },
        }
    except (KeyError, TypeError, ValueError):
        return BAD_EVENT


def test_fuzzed_json_matches_stdlib_reference_parser(spark):
    rng, lines = random.Random(0), []
    for _ in range(8_000):
        line = rng.choice(
            [
                JSON_TRADE,
                make_json_line(QUOTE),
                make_json_line(QUOTE, route='"a"', lot="1"),
            ]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(line) + 1)
            noise = rng.choice([*'{}[]":,\\ \t-+.e09é', ""])
            line = line[:position] + noise + line[position + rng.randint(0, 1) :]
        lines.append(line)
    expected = [(line, *values([parse_json_reference(line)])[0]) for line in lines]

    assert sum(row[-1] != "B" for row in expected) > 300
    assert_same_rows(
        parse(spark, "json", lines).select("line", *EVENT_SCHEMA.names), expected
    )
