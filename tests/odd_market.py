"""Generators for a small, random, synthetic market dataset with frequent edge cases.

The data is skewed: one symbol has over a third of the rows, and records cluster on a few
timestamps. It includes invalid prices, sizes, names and times, and deliberately corrupt feed lines.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.market import (
    BAD_EVENT,
    FRIDAY,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    to_feed_line,
    make_quote,
    make_trade,
    write_archive,
)
from tickloom.schemas import HEADER_COLUMNS, IDENTITY_COLUMNS, VALUE_COLUMNS

# Clocks in the session time zone skip from 02:00 to 03:00 on this date.
DST_START_DATE = date(2025, 3, 9)

_DAYS = (FRIDAY, DST_START_DATE, MONDAY, TUESDAY, WEDNESDAY)
_DAY_WITHOUT_TRADES = TUESDAY
_SYMBOL_WEIGHTS = {
    "HOT": 12,
    "hot": 2,
    "HOT ": 2,
    "": 2,
    "É": 2,
    "Ａ": 2,
    "\U0001f4c8": 2,
    "RARE": 0.2,
}
_EXCHANGE_WEIGHTS = {"X": 6, "Y": 3, "x.`y": 1, "": 0.5}
_EDGE_CASE_PRICES = (None, None, 0.0, -3.0, math.nan, math.inf, -math.inf, 1000.0)
_EDGE_CASE_SIZES = (None, 0, -100, 2**31 - 1)
_HOTSPOT_TIMES = ("02:30", "09:30", "10:00", "10:00", "10:05", "10:30", "16:00")
_JITTER_US = (0, 0, 0, 0, 1, -1, 1_000_000, -1_000_000, 1_000_001, 60_000_000)


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    eod_records = generate_edge_case_records(rng, 2_400)
    return write_archive(
        folder,
        eod_trades=(record for record in eod_records if record["rec_type"] == "T"),
        eod_quotes=(record for record in eod_records if record["rec_type"] == "Q"),
        common_events=generate_edge_case_events(
            rng, generate_edge_case_records(rng, 400) + rng.sample(eod_records, 100)
        ),
        csv_lines=_generate_feed_lines(rng, "csv"),
        json_lines=_generate_feed_lines(rng, "json"),
    )


def generate_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    """Generate about ``count`` trades and quotes, deduplicated by type and identity columns."""
    records = (_random_record(rng) for _ in range(count))
    return list(
        {
            (r["rec_type"], *(r[name] for name in IDENTITY_COLUMNS)): r for r in records
        }.values()
    )


def generate_edge_case_events(rng: random.Random, records: list[dict]) -> list[dict]:
    """Build lake events from ``records``, adding duplicates, corrections, conflicts, nulls and bad rows."""
    events = _generate_versions(rng, records)
    events += [
        {**event, rng.choice(HEADER_COLUMNS): None} for event in rng.sample(events, 40)
    ]
    events += [
        {**event, rng.choice(VALUE_COLUMNS): 7} for event in rng.sample(events, 20)
    ]
    events += [BAD_EVENT] * 10 + events[-30:]
    rng.shuffle(events)
    return events


def _random_record(rng: random.Random) -> dict:
    day = rng.choice(_DAYS)
    header = {
        "day": day,
        "symbol": rng.choices(list(_SYMBOL_WEIGHTS), _SYMBOL_WEIGHTS.values())[0],
        "exchange": rng.choices(list(_EXCHANGE_WEIGHTS), _EXCHANGE_WEIGHTS.values())[0],
        "number": rng.randint(1, 60),
    }
    if day != _DAY_WITHOUT_TRADES and rng.random() < 0.45:
        record = make_trade("00:00", None, **header)
    else:
        record = make_quote("00:00", **header)
    event_tm = _random_event_time(rng, day)
    arrival_tm = event_tm + timedelta(minutes=rng.choice((-5, 1, 30, 90, 2_000)))
    return _randomize_values(
        rng, {**record, "event_tm": event_tm, "arrival_tm": arrival_tm}
    )


def _random_event_time(rng: random.Random, day: date) -> datetime:
    draw = rng.random()
    if draw < 0.4:
        jitter = timedelta(microseconds=rng.choice(_JITTER_US))
        return at(rng.choice(_HOTSPOT_TIMES), day) + jitter
    session_time = at("09:00", day) + timedelta(hours=rng.uniform(0, 8))
    return (
        session_time
        if draw < 0.98
        else session_time + timedelta(days=rng.choice((-40, -1, 1, 15)))
    )


def _randomize_values(rng: random.Random, record: dict) -> dict:
    def sample_value(normal_value: object, edge_cases: tuple) -> object:
        return normal_value if rng.random() < 0.92 else rng.choice(edge_cases)

    price = round(rng.gauss(100, 3), 1)
    if record["rec_type"] == "T":
        return {**record, "trade_pr": sample_value(price, _EDGE_CASE_PRICES)}
    return {
        **record,
        "bid_pr": sample_value(price, _EDGE_CASE_PRICES),
        "ask_pr": sample_value(
            round(price + rng.choice((-0.2, 0, 0.2, 1, 4, 8)), 1), _EDGE_CASE_PRICES
        ),
        "bid_size": sample_value(100 * rng.randint(1, 9), _EDGE_CASE_SIZES),
        "ask_size": sample_value(100 * rng.randint(1, 9), _EDGE_CASE_SIZES),
    }


def _generate_versions(rng: random.Random, records: list[dict]) -> list[dict]:
    versions = list(records)
    for record in rng.choices(records, k=len(records) // 2) + [records[0]] * 60:
        arrival_tm = record["arrival_tm"] + timedelta(
            hours=rng.choice((-1, 0, 0, 1, 2, 30))
        )
        redelivered = {**record, "arrival_tm": arrival_tm}
        versions.append(
            redelivered if rng.random() < 0.3 else _randomize_values(rng, redelivered)
        )
    return versions


def _generate_feed_lines(rng: random.Random, feed: str) -> list[dict]:
    rows = []
    for version in _generate_versions(rng, generate_edge_case_records(rng, 200)):
        line = (
            to_feed_line(feed, version).replace("NaN", '"x"').replace("Infinity", "1e3")
        )
        if rng.random() < 0.1:
            line = rng.choice(
                ("", " ", line[: rng.randrange(len(line))], line + line, f" {line}")
            )
        day = rng.choice(_DAYS[2:])
        file_stem = rng.choice(("a", "b c", "50%+[é]"))
        path = f"data/{feed}/{day}/X/{file_stem}.txt"
        rows.append({"file_path": path, "landing_dt": day, "line": line})
    first_file_rows = [row for row in rows if row["file_path"] == rows[0]["file_path"]]
    redelivery_fields = {
        "file_path": f"data/{feed}/{WEDNESDAY}/X/again.txt",
        "landing_dt": WEDNESDAY,
    }
    return rows + [{**row, **redelivery_fields} for row in reversed(first_file_rows)]
