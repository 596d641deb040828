"""Test the array and text helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sortyard.llm.arrays import merge_ranges, slice_by_size
from sortyard.llm.frames import apply_text_udf
from sortyard.llm.texts import Texts, tokenize_lowercase
from tests.llm.corpora import make_texts


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    merged = list(zip(*merge_ranges(starts, starts + lengths)))
    covered = {
        point for start, length in ranges for point in range(start, start + length)
    }
    assert [point for start, end in merged for point in range(start, end)] == sorted(
        covered
    )
    assert all(end not in covered for _, end in merged)


def test_slices_respect_size_limit_except_for_oversized_items():
    batches = slice_by_size(np.array([3, 3, 9, 0, 1, 5]), 6)
    assert [(batch.start, batch.stop) for batch in batches] == [(0, 2), (2, 3), (3, 6)]


@given(st.lists(st.text("ab\x00", max_size=40)))
def test_hashes_are_equal_iff_bytes_are_equal(strings):
    strings = [*strings, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, *strings]
    texts = make_texts(strings)
    hashes = texts.hashes(texts.starts, texts.ends).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.none() | st.text(), min_size=1))
def test_token_spans_match_regex(strings):
    texts = Texts(pa.array(["skipped", *strings], pa.string())[1:])
    spans = tokenize_lowercase(texts, r"\p{L}").spans
    actual = zip(
        spans.owners, *map(texts.characters_before, (spans.starts, spans.ends))
    )
    assert list(actual) == [
        (index, *word.span())
        for index, text in enumerate(strings)
        for word in regex.finditer(r"\p{L}+", text or "")
    ]


def test_text_udf_handles_block_boundaries_and_invalid_utf8(spark):
    df = spark.range(50, numPartitions=1).withColumn("text", F.repeat(F.lit("é"), "id"))
    df = df.union(spark.range(1, 2).withColumn("text", F.lit(b"\xff").cast("string")))

    def count_characters(texts):
        return {"length": texts.characters_before(texts.ends)}

    result_df = df.withColumns(
        apply_text_udf(spark, count_characters, "length bigint", block_bytes=90)
    )
    assert all(row.id == row.length for row in result_df.drop("text").collect())
