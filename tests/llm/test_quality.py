"""Test the line-level quality classifier on synthetic prose and low-quality text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortyard.llm.quality import QualityModel
from sortyard.llm.training import SampleLimits, draw_labelled_sample
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
)


def good_line(seed):
    return generate_text(seed, 8 + seed % 30).capitalize() + "."


def bad_line(seed):
    words = generate_text(seed, 8 + seed % 30).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 20)][
        seed % 3
    ]


TRAINING_DOCUMENTS = [
    (
        doc_id,
        "\n".join(
            (good_line if doc_id % 4 else bad_line)(7 * doc_id + n) for n in range(3)
        ),
    )
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in TRAINING_DOCUMENTS]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [*LABELS, *LABELS[:5], (None, 1), (-1, 0), (-2, 1), (-5, None)]
    )
    return QualityModel.fit(
        add_conflicting_columns(
            make_documents_df(spark, TRAINING_DOCUMENTS + make_edge_case_documents())
        ),
        labels_df,
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        good_line(5000),
        good_line(5001),
        bad_line(5002),
        bad_line(5003),
        good_line(5004),
    ]
    text = "\r\n\n ".join(lines)
    row = model.score(make_documents_df(spark, [(1, text)])).first()
    assert [text[line.start : line.end] for line in row.lines] == lines
    assert [line.good > 0.5 for line in row.lines] == [True, True, False, False, True]
    weighted_sum = sum(line.good * (line.end - line.start) for line in row.lines)
    assert row.quality == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, model):
    rows = [
        (0, f"{make_line(5000)}\nKa\n{make_line(5001)}")
        for make_line in (good_line, bad_line)
    ]
    scored = model.score(make_documents_df(spark, rows)).collect()
    middle_line_scores = {row.text: row.lines[1].good for row in scored}
    assert middle_line_scores[rows[0][1]] > middle_line_scores[rows[1][1]] + 0.2


def test_handles_edge_case_rows(spark, model):
    documents_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents() + TRAINING_DOCUMENTS[:8])
    )
    rows = model.score(documents_df).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        make_edge_case_documents() + TRAINING_DOCUMENTS[:8]
    )
    assert all(0 <= row.quality <= 1 and row.kept == "kept" for row in rows)
    assert [(row.quality, row.lines) for row in rows if row.doc_id in (-1, -2, -3)] == [
        (0, [])
    ] * 3
    assert len({row.quality for row in rows if row.doc_id == -9}) == 1
    filtered_df = model.keep(documents_df, 0.7)
    assert filtered_df.schema == documents_df.schema
    assert to_multiset(row[:2] for row in filtered_df.collect()) == to_multiset(
        r[:2] for r in rows if r.quality >= 0.7
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert model.score(empty_df).isEmpty()
    untrained_model = QualityModel.fit(empty_df, make_labels_df(spark, []))
    assert (
        untrained_model.score(make_documents_df(spark, TRAINING_DOCUMENTS[:1]))
        .first()
        .quality
        == 0.5
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(spark, TRAINING_DOCUMENTS)
    labels_df = make_labels_df(spark, LABELS)
    limits = SampleLimits(documents=50, text_bytes=9000)
    texts = draw_labelled_sample(documents_df, labels_df, limits).texts
    assert 7000 < (texts.ends - texts.starts).sum() <= 9000
    repartitioned_texts = draw_labelled_sample(
        documents_df.repartition(3), labels_df.coalesce(1), limits
    ).texts
    assert texts.data.tobytes() == repartitioned_texts.data.tobytes()
    balanced_labels = draw_labelled_sample(
        documents_df, labels_df, SampleLimits(60, 10**6), balanced=True
    ).labels
    assert (len(balanced_labels), balanced_labels.sum()) == (60, 30)


@pytest.mark.parametrize("balanced", [False, True])
def test_samples_long_texts_only_within_remaining_byte_budget(spark, balanced):
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(100)])
    hash_ordered_ids = [
        row.doc_id for row in labels_df.orderBy(F.xxhash64("doc_id")).collect()
    ]
    sizes = [50, 9990, 9000, 3000, *[50] * 96]
    documents_df = make_documents_df(
        spark, [(n, str(n).ljust(size)) for n, size in zip(hash_ordered_ids, sizes)]
    )
    limits = SampleLimits(documents=200, text_bytes=20_000 if balanced else 10_000)
    texts = draw_labelled_sample(
        documents_df, labels_df, limits, balanced=balanced
    ).texts
    assert sorted(texts.ends - texts.starts) == [*[50] * 97, 3000]
