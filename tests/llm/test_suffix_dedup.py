"""Test substring deduplication (suffix sorting over a prefix-free parse) against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sortyard.llm.arrays import expand_ranges
from sortyard.llm.prefix_free import PrefixFreeParser
from sortyard.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
    make_texts,
)


def deduplicate_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_substrings(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    counts = Counter(
        substring for _, data in texts for substring in iter_substrings(data)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(iter_substrings(data)):
            if counts[substring] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def results(documents_df, length):
    rows = remove_duplicate_substrings(documents_df, length).collect()
    return to_multiset(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@given(st.text("ab", max_size=200) | st.text(max_size=200), st.integers(16, 41))
def test_each_long_suffix_starts_in_exactly_one_phrase(text, depth):
    parser = PrefixFreeParser(depth)
    texts = make_texts(["short", text * 2, "short"])
    phrases = parser.phrases(texts)
    starts = phrases.at - phrases.lead
    suffix_starts = expand_ranges(starts, phrases.end - starts - depth + 1)
    assert np.array_equal(
        suffix_starts, np.arange(texts.starts[1], texts.ends[1] - depth + 1)
    )


def test_matches_brute_force_on_repeated_passages_duplicates_and_edge_cases(
    either_spark,
):
    passage = generate_text(1, 70)
    ascii_text = generate_text(2, 100).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(n, n % 50)} {passage} {generate_text(-n, n % 7)}"
        for n in range(3, 60)
    ]
    texts += [
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"<{ascii_text[-199:]}>",
        f"[{ascii_text[-199:]}]",
    ]
    texts += [replace_words(generate_text(70, 400), seed, 6) for seed in range(8)]
    texts += [
        "spam " * 41,
        "hams " * 40,
        "b" * 200,
        "c" * 201,
        f"{generate_text(71, 50)}|" * 2,
    ]
    texts += [
        generate_text(72, 90),
        generate_text(72, 90)[:150],
        generate_text(72, 90)[150:300],
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = results(
        add_conflicting_columns(make_documents_df(either_spark, rows)), 200
    )
    assert actual == to_multiset(deduplicate_brute_force(rows, 200))
    assert (57, 202, ((1, 201),), b"<>") in actual
    assert (59, 201, (), texts[59].encode()) in actual


@pytest.mark.parametrize("length", [16, 23])
def test_matches_brute_force_on_low_entropy_random_texts(either_spark, length):
    rng = random.Random(length)
    char_lists = (rng.choices("\x00a", (1, 3), k=rng.randrange(90)) for _ in range(200))
    rows = list(enumerate(map("".join, char_lists)))
    assert results(make_documents_df(either_spark, rows), length) == to_multiset(
        deduplicate_brute_force(rows, length)
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_handles_empty_input_and_text_below_min_length(spark, rows):
    assert results(make_documents_df(spark, rows), 200) == to_multiset(
        deduplicate_brute_force(rows, 200)
    )
