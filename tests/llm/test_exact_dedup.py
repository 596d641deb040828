"""Test exact deduplication by progressive refinement against grouping on the full text."""

from __future__ import annotations

from collections import defaultdict

from sortyard.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
)

COMMON_PREFIX = generate_text(1, 100)
ROWS = [
    (1, "Same Text"),
    (7, "sAME tEXT"),
    (None, "same text"),
    (2, "same tex_"),
    (3, "É and A"),
    (4, "é and A"),
    (5, "É AND a"),
    (6, COMMON_PREFIX + " one"),
    (8, COMMON_PREFIX + " two"),
    (8, COMMON_PREFIX + " ONE"),
    *((doc_id, "a crowd") for doc_id in range(100, 400)),
    *make_edge_case_documents(),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


def test_marks_each_row_with_its_duplicate_group(spark):
    groups = group_duplicates(ROWS)
    marked = mark_duplicates(
        add_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()
    assert to_multiset(marked) == to_multiset(
        (
            doc_id,
            *groups[lowercase_ascii(text)],
            doc_id == groups[lowercase_ascii(text)][0],
        )
        for doc_id, text in ROWS
    )
    assert {
        (1, 7, 3, False),
        (4, 4, 1, True),
        (3, 5, 2, False),
        (-2, -1, 3, False),
    } <= set(marked)


def test_keeps_exactly_one_row_per_text(either_spark):
    documents_df = add_conflicting_columns(make_documents_df(either_spark, ROWS))
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert to_multiset(
        (row.doc_id, lowercase_ascii(row.text), row.digest)
        for row in deduped_df.collect()
    ) == to_multiset(
        (keep_id, text, "digest")
        for text, (keep_id, _) in group_duplicates(ROWS).items()
    )


def test_handles_empty_input(spark):
    assert mark_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
