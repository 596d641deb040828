"""Test Wu-Manber benchmark decontamination against brute-force n-gram matching."""

from __future__ import annotations

import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from sortyard.llm.decontamination import (
    SHARD_BYTES,
    SHARDS_PER_PASS,
    BenchmarkWindows,
    WuManber,
    drop_contaminated,
    find_contamination,
    search,
)
from sortyard.llm.mapped import MemoryMapped
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    make_arrow_table,
    make_texts,
)
from tests.support.sessions import create_session

QUESTION = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Two-Words"),
    (3, None),
    (4, "?!"),
    (None, generate_text(2, 12)),
]
CONTAMINATED_DOCUMENTS = [
    (1, f"{generate_text(3, 200)} {QUESTION.title()} {generate_text(4, 300)}"),
    (2, ", ".join(QUESTION.split()[5:15])),
    (3, " ".join(QUESTION.split()[:9])),
    (4, " ".join(QUESTION.split()[9:18])),
    (5, "one two words, TWO_WORDS two"),
    (None, generate_text(2, 12)),
]


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def find_contamination_brute_force(text, items, window_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        size = min(window_size, len(item))
        windows = {item[start : start + size] for start in range(len(item) - size + 1)}
        for start in range(len(words) - size + 1) if size else ():
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        make_arrow_table(items, item_id=pa.int64(), text=pa.string())
    )


small_vocabulary_texts = st.lists(
    st.sampled_from(["a", "B", "é", "-"]), max_size=300
).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(small_vocabulary_texts, min_size=1),
    st.lists(small_vocabulary_texts, max_size=6),
    st.integers(1, 10),
)
def test_search_matches_brute_force(texts, items, window_size):
    items = [(str(item_id), text) for item_id, text in enumerate(items, start=8)]
    table = make_arrow_table(items, item_id=pa.string(), text=pa.string())
    expected = [
        find_contamination_brute_force(text, items, window_size) for text in texts
    ]
    for shards in ([table], [table[2:], table[:3]]):
        actual = search(
            make_texts(texts),
            [BenchmarkWindows(shard, window_size) for shard in shards],
        )
        rows = (row.values() for row in pa.table(actual).to_pylist())
        assert [
            (num_words, tuple(hits), tuple(ids)) for num_words, hits, ids in rows
        ] == expected


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 500, 50_000)
    matcher = WuManber(sliding_window_view(words[1000:1100], 10))
    assert sorted(matcher.occurrences(words)[0]) == list(range(1000, 1091))
    assert len(matcher._stops(sliding_window_view(words, 10))) < len(words) / 50


def test_tables_are_memory_mapped_not_serialized_per_task(spark):
    arrays = {
        "numbers": np.arange(100_001),
        "words": pa.array(["a", "é"]),
        "none": np.empty(0),
    }
    handle = pickle.dumps(MemoryMapped(spark, arrays, "tables"))
    loaded = pickle.loads(handle).load()
    assert len(handle) < 2000 and not loaded["numbers"].flags.writeable
    assert all(
        loaded[name].tolist() == array.tolist() for name, array in arrays.items()
    )


def test_scans_documents_once_with_multiple_shards(spark):
    documents_df = make_documents_df(spark, CONTAMINATED_DOCUMENTS)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = documents_df.mapInArrow(count_rows, documents_df.schema)
    clean_rows = drop_contaminated(
        instrumented_df, benchmark_df, shard_bytes=250
    ).collect()
    assert {row.doc_id for row in clean_rows} == {3, 4} and rows_read.value == len(
        CONTAMINATED_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("shard_bytes", "per_pass"), [(SHARD_BYTES, 16), (250, 16), (250, 1)]
)
def test_handles_edge_case_rows_with_single_or_multiple_shards(
    spark, shard_bytes, per_pass
):
    spark = create_session(spark, {SHARDS_PER_PASS.setting: per_pass})
    rows = CONTAMINATED_DOCUMENTS + make_edge_case_documents()
    documents_df = add_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    expected = [
        (doc_id, *find_contamination_brute_force(text, BENCHMARK_ITEMS, 10))
        for doc_id, text in rows
    ]
    assert expected[1] == (2, 10, tuple(range(10)), ("10", "9"))
    actual = find_contamination(
        documents_df, add_conflicting_columns(benchmark_df), shard_bytes=shard_bytes
    ).collect()
    assert to_multiset(
        (*row[:2], tuple(row[2]), tuple(row[3])) for row in actual
    ) == to_multiset(expected)
    clean_df = drop_contaminated(documents_df, benchmark_df, shard_bytes=shard_bytes)
    assert clean_df.schema == documents_df.schema
    assert to_multiset(clean_df.select("doc_id").collect()) == to_multiset(
        row[:1] for row in expected if not row[2]
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, CONTAMINATED_DOCUMENTS[1:2]),
        make_benchmark_df(spark, []),
    )
    assert result_df.collect() == [(2, 10, [], [])]
