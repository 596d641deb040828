"""Test that Bloom filters prune rows without affecting results, even when saturated."""

from __future__ import annotations

import pytest

from sortyard.llm.exact_dedup import drop_exact_duplicates
from sortyard.llm.frames import BLOOM_FILTER_WORDS, mark_bloom_matches
from sortyard.llm.jaccard import drop_near_duplicates
from tests.llm.corpora import make_documents_df, replace_words, generate_text
from tests.support.sessions import create_session

ORIGINALS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def saturated_spark(spark):
    """Return a session with tiny Bloom filters to simulate saturation on a very large corpus."""
    return create_session(spark, {BLOOM_FILTER_WORDS.setting: 1})


def collect_doc_ids(documents_df):
    return sorted(row.doc_id for row in documents_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = mark_bloom_matches(
        spark.range(20_000), spark.range(0, 20_000, 4)
    ).filter("sieved")
    ids = {row.id for row in matched_df.collect()}
    assert ids >= set(range(0, 20_000, 4)) and len(ids) < 5010


def test_saturated_bloom_filter_matches_all_rows(saturated_spark):
    probe_df = saturated_spark.range(1000)
    build_df = saturated_spark.range(1000, 2000)
    assert mark_bloom_matches(probe_df, build_df).filter("sieved").count() == 1000


def test_drops_only_exact_duplicates_with_saturated_bloom_filter(saturated_spark):
    duplicates = [(-1 - doc_id, text) for doc_id, text in ORIGINALS[:150]]
    deduped_df = drop_exact_duplicates(
        make_documents_df(saturated_spark, ORIGINALS + duplicates)
    )
    assert collect_doc_ids(deduped_df) == list(range(300))


def test_drops_only_near_duplicates_with_saturated_bloom_filter(saturated_spark):
    near_duplicates = [
        (1000 + doc_id, replace_words(text, doc_id, 1))
        for doc_id, text in ORIGINALS[:150]
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(saturated_spark, ORIGINALS + near_duplicates)
    )
    assert collect_doc_ids(deduped_df) == list(range(300))
