"""Test contamination detection at the threshold, across document lengths and item placements."""

import math

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.landing import table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tillworks.llm.corpus import SCHEMAS
from tillworks.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    plan_size_partitions,
    add_boundary_line_items,
)
from tillworks.llm.line_templates import drop_recurring_lines


def test_detects_items_of_all_sizes_at_threshold_but_not_below(spark):
    items = {
        size: generate_text(("item", size), size + 4).split()
        for size in [*range(1, 70), 300, 1_100]
    }
    threshold_prefixes = {
        size: " ".join(words[: math.ceil(size * 0.8) + 4])
        for size, words in items.items()
    }
    rows = [
        (size, f"{generate_text(size, 400)} {prefix} {generate_text(-size, 9)}")
        for size, prefix in threshold_prefixes.items()
    ]
    rows += [
        (-size, f"zzz {prefix.rpartition(' ')[0]} zzz")
        for size, prefix in threshold_prefixes.items()
    ]
    rows.append((0, ". ".join(threshold_prefixes.values()).title()))
    benchmark = table(
        spark, SCHEMAS["benchmark"], [(i, " ".join(w)) for i, w in items.items()]
    )
    actual = find_contamination(documents(spark, rows), benchmark).select(
        "doc_id", "item_id"
    )
    assert_same_rows(actual, [(doc_id, size) for size in items for doc_id in (size, 0)])


def test_detects_fragmented_item_and_ignores_common_phrase(spark):
    common_phrase = "which of the following statements is the most nearly true"
    items = [(i, f"{common_phrase} {generate_text(i, 20)}") for i in range(50)]
    words = items[7][1].split()
    fragments = (
        " ".join([*words[i : i + 5], generate_text(("gap", i), 500)])
        for i in range(len(words) - 4)
    )
    docs = documents(
        spark,
        [
            (1, " ".join(fragments)),
            (2, f"{common_phrase} {generate_text('other', 50)}"),
        ],
    )
    actual = find_contamination(docs, table(spark, SCHEMAS["benchmark"], items))
    assert_same_rows(actual, [(1, 7, 1, 26, 26, 1.0)])


def test_removes_only_contaminated_rows(either_spark):
    docs = add_conflicting_columns(documents(either_spark, make_edge_case_documents()))
    leaked_texts = (generate_text("unnamed", 30), generate_text("same id", 30))
    benchmark = add_conflicting_columns(
        table(either_spark, SCHEMAS["benchmark"], list(enumerate(leaked_texts)))
    )
    expected = [
        row for row in collect_rows(docs) if not (row[1] or "").startswith(leaked_texts)
    ]
    assert_same_rows(remove_contaminated(docs, benchmark), expected)


def test_detects_item_truncated_by_line_deduplication(spark):
    item = "\n".join(
        generate_text(("line", i), n_words) for i, n_words in enumerate([4, 30, 4])
    )
    docs = documents(
        spark,
        [
            (i, f"{generate_text(i, 20)} {item} {generate_text(-i, 20)}")
            for i in range(1, 6)
        ],
    )
    benchmark = table(
        spark, SCHEMAS["benchmark"], [(1, item), (2, "a\nb\nc"), (3, None)]
    )
    assert add_boundary_line_items(benchmark).count() == 4
    assert remove_contaminated(
        drop_recurring_lines(docs), add_boundary_line_items(benchmark)
    ).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        plan_size_partitions(0, 1e-6)
