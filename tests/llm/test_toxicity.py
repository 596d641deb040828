"""Tests for toxicity scoring and toxic span detection, using synthetic insults."""

from __future__ import annotations

import random

import pytest

from sortyard.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ["zork", *(f"blärg{ending}" for ending in ("o", "ish", "er", "face", "ing"))]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 30 + seed % 100).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TRAINING_DOCUMENTS = [
    (n, generate_text(n, 30 + n % 100) if n % 5 else generate_toxic_text(n))
    for n in range(300)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_DOCUMENTS]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels_df(
        spark, [*LABELS, *LABELS[:5], (None, 1), (-1, 1), (-2, 0), (-5, None)]
    )
    return ToxicityModel.fit(
        add_conflicting_columns(
            make_documents_df(spark, TRAINING_DOCUMENTS + make_edge_case_documents())
        ),
        labels,
    )


def test_spans_cover_toxic_words_including_unseen_variants(spark, model):
    text = f"😀 {generate_text(1000, 20)} “ZORK, blärgo” {generate_text(1001, 20)} Blärgness! {generate_text(1002, 5)}"
    row = model.tag(make_documents_df(spark, [(1, text)])).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "ZORK, blärgo",
        "Blärgness",
    ]
    assert row.toxicity > 0.9 and all(0.5 < span.probability <= 1 for span in row.spans)


def test_fit_spans_trains_on_span_annotations(spark, model):
    documents = make_documents_df(
        spark, [(doc_id, f"ü😀 {text}") for doc_id, text in TRAINING_DOCUMENTS]
    )
    student_model = ToxicityModel.fit_spans(
        documents, model.tag(documents).select("doc_id", "spans")
    )
    row = student_model.tag(
        make_documents_df(spark, [(1, "Zork! Kalo mi, blärgish ne.")])
    ).first()
    assert [span[:2] for span in row.spans] == [(0, 4), (15, 23)] and row.toxicity > 0.5


def test_classifies_unseen_documents(spark, model):
    rows = [
        (n, generate_text(n, n % 300) if n % 2 else generate_toxic_text(n))
        for n in range(2000, 2100)
    ]
    tagged = model.tag(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in tagged if row.toxicity >= 0.5} == set(
        range(2000, 2100, 2)
    )


def generate_text_with_spaced_insults(seed, length, gap):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for index in range(gap // 2, length, gap):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def test_classification_is_robust_to_document_length(spark):
    # Long clean documents that quote one insult can bias a model toward scoring long texts as clean.
    hard_negatives = [
        (n, generate_text_with_spaced_insults(n, 1500, 1500)) for n in range(300, 330)
    ]
    labels = make_labels_df(
        spark, LABELS + [(doc_id, 0) for doc_id, _ in hard_negatives]
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, TRAINING_DOCUMENTS + hard_negatives), labels
    )
    prefix = generate_text(3000, 50_000)
    suffix = generate_text(3001, 50_000)
    toxic = [
        generate_text_with_spaced_insults(3002, 100_000, 60),
        " ".join(f"{generate_text(n, 49)} zork" for n in range(4000, 6000)),
        f"{prefix} {generate_text_with_spaced_insults(3003, 80, 20)} {suffix}",
        f"{prefix} {suffix} {generate_text_with_spaced_insults(3004, 80, 20)}",
    ]
    clean = [
        f"{prefix} {suffix}",
        generate_text_with_spaced_insults(3005, 100_000, 5000),
    ]
    tagged = model.tag(make_documents_df(spark, enumerate(toxic + clean))).select(
        "doc_id", "toxicity"
    )
    assert [score >= 0.5 for _, score in sorted(tagged.collect())] == [True] * 4 + [
        False
    ] * 2


def test_edge_case_documents_are_preserved_and_not_flagged(spark, model):
    rows = model.tag(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        make_edge_case_documents()
    )
    assert all(
        0 <= row.toxicity < 0.5 and row.spans == [] and row.kept == "kept"
        for row in rows
    )
    assert {row.toxicity for row in rows if row.doc_id in (-1, -2, -3, -4)} == {0}


def test_handles_empty_inputs_and_single_class_labels(spark, model):
    assert model.tag(make_documents_df(spark, [])).isEmpty()
    documents = make_documents_df(spark, TRAINING_DOCUMENTS[:10])
    for labels in ([], LABELS[1:5], LABELS[:1]):
        untrained = ToxicityModel.fit(documents, make_labels_df(spark, labels))
        assert (
            untrained.tag(documents).select("toxicity", "spans").collect()
            == [(0, [])] * 10
        )
