"""Tests for recovering rejected lines. All lines are synthetic and deliberately malformed."""

from tests.compare import assert_same_rows
from tests.market import values
from tests.test_feeds import QUOTE, TRADE, make_csv_line, make_json_line
from tickloom.plans.recovery import recover_lines, recover_fragments
from tickloom.schemas import RECORD_SCHEMA
from tickloom.sources.lake import EventLake

TRADE_WITH_BRACES = {**TRADE, "symbol": '}{ " \\'}
ONE = make_json_line(TRADE_WITH_BRACES, extra='{"a":[{},{}]}')
OTHER = make_json_line(QUOTE, bid_size='"100"')
MALFORMED_CSV_LINE = make_csv_line(
    TRADE,
    trade_dt=" 2025/03/10 ",
    event_type=" t",
    event_tm="2025-03-10T09:30:00.5",
    price='"75.25"',
)

RECOVERY_CASES = {
    MALFORMED_CSV_LINE.replace(",", ";"): [TRADE],
    OTHER: [QUOTE],
    f" {ONE} {OTHER}{{}} ": [TRADE_WITH_BRACES, QUOTE, None],
    f"[{ONE}]": [TRADE_WITH_BRACES],
    f"[{ONE}, {OTHER}]": [TRADE_WITH_BRACES, QUOTE],
    **dict.fromkeys(
        (
            *(
                "",
                "[]",
                f"{ONE},{OTHER}",
                f"[{ONE}{OTHER}]",
                f"[{ONE},1]",
                f"[{ONE},null]",
            ),
            *(
                f'[{ONE},"{{}}"]',
                f"{ONE}{OTHER[:-1]}",
                f"{ONE}{OTHER} x",
                f"[{ONE}][{ONE}]",
            ),
            f'{{"a":[{{}}{{}}]}},{ONE}',
            f'[{ONE}],"more":[{ONE}]',
            MALFORMED_CSV_LINE.replace(",", ";", 2),
            make_csv_line(TRADE, trade_dt="2025/03-10"),
            make_csv_line(TRADE, event_seq_nb='"1.0"'),
            make_json_line(TRADE, price='"+5"'),
        ),
        [None],
    ),
}


def make_rejected_df(spark):
    return spark.createDataFrame(
        [("a.txt", raw) for raw in RECOVERY_CASES], "file_path string, raw string"
    )


def test_recovers_only_complete_content(spark):
    expected = [
        (
            "a.txt",
            raw,
            fragment_nb,
            record is not None,
            *values([record or {}], RECORD_SCHEMA)[0],
        )
        for raw, records in RECOVERY_CASES.items()
        for fragment_nb, record in enumerate(records, start=1)
    ]
    assert_same_rows(recover_fragments(make_rejected_df(spark)), expected)


def test_recovery_is_idempotent(spark, tmp_path):
    for _ in range(2):
        recover_lines(make_rejected_df(spark), str(tmp_path))
    expected_records = [
        record for records in RECOVERY_CASES.values() for record in records
    ]
    lake = EventLake(spark, str(tmp_path / "recovered"))
    assert_same_rows(lake.read(), values(filter(None, expected_records)))
    assert spark.read.parquet(
        str(tmp_path / "rejected")
    ).count() == expected_records.count(None)
