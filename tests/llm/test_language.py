"""Test language identification and segmentation by script and spelling on synthetic languages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortyard.llm.arrays import lengths_to_offsets
from sortyard.llm.language import LanguageModel, viterbi_decode
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    make_arrow_table,
)

SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo".split(),
    "bb": "schw ütz pfr ach ne ung eck sa".split(),
    "cc": "да не ло ми ру жа".split(),
    "dd": "山 川 日 月 木".split(),
    "ee": "山の 川は 日が 月を 木に".split(),
}


def generate_language_text(language, seed, num_words):
    return generate_text(seed, num_words, SYLLABLES[language])


def make_training_df(spark, rows):
    types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    return add_conflicting_columns(
        spark.createDataFrame(make_arrow_table(rows, **types))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, n, 50), language)
        for n in range(10)
        for language in SYLLABLES
    ]
    rows += [(n, generate_language_text("aa", n, 50), "aa") for n in range(10, 200)]
    rows += [
        (None, "ka", "bb"),
        (1, None, "null"),
        (2, "123", "digits"),
        (3, "ka lo", None),
    ]
    return LanguageModel.fit(make_training_df(spark, rows), per_language=30)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.floats(0, 3), st.integers(0, 99))
def test_viterbi_finds_optimal_path_for_each_chain(lengths, penalty, seed):
    offsets = lengths_to_offsets(np.array(lengths, int))
    scores = np.random.default_rng(seed).normal(size=(offsets[-1], 3))
    paths = viterbi_decode(scores, offsets, penalty)
    for emissions, path in zip(
        np.split(scores, offsets[1:-1]), np.split(paths, offsets[1:-1])
    ):
        candidates = np.array([path, *product(range(3), repeat=len(emissions))], int)
        path_scores = emissions[np.arange(len(emissions)), candidates].sum(
            1
        ) - penalty * (np.diff(candidates) != 0).sum(1)
        assert path_scores[0] == pytest.approx(path_scores.max())


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 4),
    st.sampled_from([0, 1, 4, 20]),
    st.integers(0, 8),
    st.integers(0, 99),
)
def test_long_chains_with_ties_match_reference_viterbi_score(
    num_states, penalty, score_boost, seed
):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(np.array([530, 0, 3000, 70]))
    scores = rng.integers(-3, 1, (offsets[-1], num_states)).astype(float)
    scores[
        np.arange(len(scores)), rng.integers(num_states, size=120).repeat(30)
    ] += score_boost
    paths = viterbi_decode(scores, offsets, penalty)
    for emissions, path in zip(
        np.split(scores, offsets[1:-1]), np.split(paths, offsets[1:-1])
    ):
        best_scores = np.zeros(num_states)
        for emission in emissions:
            best_scores = emission + np.maximum(
                best_scores, best_scores.max() - penalty
            )
        num_switches = np.count_nonzero(np.diff(path))
        assert (
            emissions[np.arange(len(emissions)), path].sum() - penalty * num_switches
            == best_scores.max()
        )


def test_segments_multilingual_text_without_splitting_at_loanword(spark, model):
    segments = [
        (
            "aa",
            f"{generate_language_text('aa', 500, 30)} ung {generate_language_text('aa', 501, 30)} kalomi",
        ),
        ("bb", f"Schwütz {generate_language_text('bb', 502, 12)}"),
        ("cc", "Да"),
        ("dd", generate_language_text("dd", 503, 20)),
        ("ee", "山の川は"),
    ]
    text = "😀 " + ", 7 ".join(segment for _, segment in segments) + "."
    row = model.identify(make_documents_df(spark, [(1, text)])).first()
    assert [
        (span.language, text[span.start : span.end]) for span in row.spans
    ] == segments
    letter_fraction = sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.language, row.confidence) == ("aa", pytest.approx(letter_fraction))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    documents = [*make_edge_case_documents(), (1, "αβγ δε"), (2, "\u0301 \u0301")]
    rows = model.identify(
        add_conflicting_columns(make_documents_df(spark, documents))
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(documents)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.language in SYLLABLES and 0 <= row.confidence <= 1
        else:
            assert (row.language, row.confidence, row.spans) == ("und", 0, [])
    assert [(row.language, row.confidence) for row in rows if row.doc_id == 1] == [
        ("aa", 0)
    ]


def test_handles_empty_input(spark, model):
    assert model.identify(make_documents_df(spark, [])).isEmpty()
    row = (
        LanguageModel.fit(make_training_df(spark, []))
        .identify(make_documents_df(spark, [(1, "ka")]))
        .first()
    )
    assert (row.language, row.confidence) == ("und", 0)
