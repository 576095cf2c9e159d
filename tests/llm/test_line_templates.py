"""Test detection and removal of recurring line templates, using synthetic log lines and names."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan, table_to_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    is_jvm_only_plan,
)
from tickloom.llm import line_templates
from tickloom.llm.line_templates import drop_recurring_lines, find_recurring_templates
from tickloom.runtime.scratch import written

NAMES = ("ada", "bo", "cy", "dee", "eli", "flo")


def make_page(page_id: int) -> str:
    name = NAMES[page_id]
    lines = (
        f"Posted by {name} in the general forum",
        generate_text(100 + page_id, 12),
        f"Connection from 10.0.0.{page_id} closed by  user {name}",
        f"Connection from 10.0.1.{page_id} opened for user {name.upper()}",
        "",
        "Thank you",
        "All rights reserved.",
    )
    return "\n".join(lines)


def expected_cleaned_text(page_id: int) -> str:
    return f"{generate_text(100 + page_id, 12)}\n"


def test_masks_variable_fields_and_separates_templates_in_same_leaf(spark):
    docs = make_documents_df(spark, [(n, make_page(n)) for n in range(6)])
    assert_same_rows(
        find_recurring_templates(docs),
        [
            ("Posted by <*> in the general forum", 6),
            ("Connection from <*> closed by user <*>", 6),
            ("Connection from <*> opened for user <*>", 6),
            ("Thank you", 6),
            ("All rights reserved.", 6),
        ],
    )


def test_variants_merge_transitively_into_more_frequent_template(spark):
    lines = ["k k a b c d e"] * 4 + ["k k a b c x y"] * 2 + ["k k z b c x y"]
    docs = make_documents_df(
        spark, [(n, f"{line}\n{generate_text(n, 2)}") for n, line in enumerate(lines)]
    )
    assert_same_rows(find_recurring_templates(docs), [("k k <*> b c <*> <*>", 7)])


@pytest.mark.parametrize("n_texts", [6, 20_000])
def test_finds_template_when_higher_ranked_lines_share_its_constant_tokens(
    spark, n_texts
):
    names = (
        str(n).translate(str.maketrans("0123456789", "ABCDEFGHIJ"))
        for n in range(n_texts)
    )
    lines = ["k k a b p q r", "k k s t c d u"] * 2 + [
        f"k k a b c d {name}" for name in names
    ]
    docs = make_documents_df(spark, enumerate(lines))
    assert_same_rows(find_recurring_templates(docs), [("k k a b c d <*>", n_texts)])


def test_large_leaf_templates_match_brute_force(spark):
    rng = random.Random(0)
    lines = [" ".join(["k", "k", *rng.choices("abcde", k=8)]) for _ in range(500)]
    lines += rng.choices(lines[:40], k=100)
    docs = make_documents_df(
        spark, [(n, line + "\n" * n) for n, line in enumerate(lines)]
    )

    line_counts = (
        spark.createDataFrame(zip(lines), "line string").groupBy("line").count()
    )
    ranked_lines = line_counts.orderBy(
        F.floor(F.log2("count")), F.shiftrightunsigned(F.xxhash64("line"), 7)
    )
    template_by_line = {}
    for row in reversed(ranked_lines.collect()):
        row_tokens = row.line.split()[2:]
        match_counts = {
            line: sum(map(str.__eq__, row_tokens, line.split()[2:]))
            for line in template_by_line
        }
        best_match = max(match_counts, key=match_counts.get, default=None)
        template_by_line[row.line] = (
            template_by_line[best_match]
            if match_counts.get(best_match, 0) > 4
            else row.line
        )

    expected = []
    for template in set(template_by_line.values()):
        group = [line.split() for line in lines if template_by_line[line] == template]
        fields = (
            tokens[0] if len(set(tokens)) == 1 else "<*>" for tokens in zip(*group)
        )
        if len(group) >= 5:
            expected.append((" ".join(fields), len(group)))
    assert len(expected) > 10
    assert_same_rows(find_recurring_templates(docs), expected)


def test_small_leaves_skip_index_and_yield_same_templates(
    spark, cramped_spark, monkeypatch
):
    rng = random.Random(0)
    prefixes = [*NAMES * 40, *["large"] * 200]
    lines = {" ".join([prefix, "k", *rng.choices("abcd", k=7)]) for prefix in prefixes}
    rows = list(enumerate(sorted(lines) + sorted(lines)[::3]))
    indexed_counts = []
    original = line_templates._seekers

    def record_indexed_count(ranked, *args):
        indexed_counts.append(ranked.count())
        return original(ranked, *args)

    monkeypatch.setattr(line_templates, "_seekers", record_indexed_count)
    indexed_result = table_to_rows(
        find_recurring_templates(make_documents_df(cramped_spark, rows))
    )
    assert_same_rows(
        find_recurring_templates(make_documents_df(spark, rows)), indexed_result
    )
    assert {template.split()[0] for template, _ in indexed_result} == set(prefixes)
    assert indexed_counts == [
        len(lines),
        sum(line.startswith("large") for line in lines),
    ]


def test_drops_recurring_short_lines_and_keeps_blank_lines(spark):
    rows = [
        (n, f"Advertisement\n{name}\n\n \nRead more\nPage {n}")
        for n, name in enumerate(NAMES)
    ]
    result = drop_recurring_lines(make_documents_df(spark, rows)).select(
        "text", "n_lines_dropped"
    )
    assert_same_rows(result, [(f"{name}\n\n ", 3) for name in NAMES])


def test_drops_only_recurring_lines(any_spark):
    duplicates = [(20 + n, "one text that was copied a lot") for n in range(9)]
    same_prefix = [(40 + n, f"It is {generate_text(n, 5)}") for n in range(9)]
    below_threshold = [
        (60 + n, f"only four texts have this\n{generate_text(n, 3)}") for n in range(4)
    ]
    unchanged = [
        *duplicates,
        *same_prefix,
        *below_threshold,
        (70, "one text says it often\n" * 9),
        *make_edge_case_rows(),
    ]
    pages = [*((n, make_page(n)) for n in range(6)), (6, "All rights  reserved.")]

    result = drop_recurring_lines(
        written(make_documents_df(any_spark, pages + unchanged))
    )
    assert is_jvm_only_plan(get_query_plan(result))
    cleaned = [*((n, expected_cleaned_text(n)) for n in range(6)), (6, "")]
    expected = table_to_rows(
        make_documents_df(any_spark, cleaned + unchanged).drop("n_chars")
    )
    n_dropped = [5] * 6 + [1] + [0] * len(unchanged)
    assert_same_rows(
        result.drop("n_chars"), [(*row, n) for row, n in zip(expected, n_dropped)]
    )


def test_keep_first_preserves_lines_in_first_text_and_its_duplicates(spark):
    rows = [
        *((n, make_page(n)) for n in range(5)),
        (None, make_page(5)),
        (9, make_page(0)),
    ]
    result = drop_recurring_lines(make_documents_df(spark, rows), keep_first=True)
    cleaned = [
        *((n, expected_cleaned_text(n)) for n in range(1, 5)),
        (None, expected_cleaned_text(5)),
    ]
    assert_same_rows(
        result.select("doc_id", "text"),
        [(0, make_page(0)), (9, make_page(0)), *cleaned],
    )


def test_scales_linearly_in_line_count_with_downstream_filter(spark):
    blocks = [f"\n{name} stays\nshort line\nAll rights reserved." for name in NAMES]
    rows = [(n, str(n) + blocks[n] * 40_000) for n in range(5)]
    result = drop_recurring_lines(written(make_documents_df(spark, rows))).where(
        "text != ''"
    )
    assert [row.n_lines_dropped for row in result.collect()] == [80_001] * 5


def test_empty_table(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).isEmpty()
