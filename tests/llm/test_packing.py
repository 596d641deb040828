"""Test that sequence packing preserves every token and needs little padding."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sortyard.llm import tokens
from sortyard.llm.bin_slack import solve_subset_sum, plan_slots
from sortyard.llm.packing import MAX_SLACK, assemble_sequences, pack_documents
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

SPACES = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c"]
FRAGMENTS = [
    *SPACES,
    "'s",
    "'",
    "a",
    "Z",
    "é",
    "9",
    ".",
    ",",
    "?!",
    "\r",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_REMEMBERED_WORDS", 30)
        yield tokens.Encoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | edge_case_texts, min_size=1))
@example(["ends in a blank line\n\n", "Next,\nand more."])
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 5)), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(items, capacity):
    selected = solve_subset_sum(items, capacity)
    sums = map(
        sum, product(*(range(0, length * count + 1, length) for length, count in items))
    )
    assert all(count <= items[index][1] for index, count in selected.items())
    selected_sum = sum(items[index][0] * count for index, count in selected.items())
    assert selected_sum == max(total for total in sums if total <= capacity)


def test_plan_finds_packing_missed_by_first_fit_decreasing():
    slots = plan_slots({7: 1000, 5: 1000, 4: 3000, 2: 1000}, capacity=13, max_slack=13)
    assert [
        (slot.first_sequence, slot.length, slot.per_sequence) for slot in slots
    ] == ([(0, 7, 1), (0, 4, 1), (0, 2, 1), (1000, 5, 1), (1000, 4, 2)])


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)), st.integers(0, 24))
def test_plan_assigns_each_token_exactly_once(histogram, max_slack):
    assignment_counts = Counter()
    sequences = defaultdict(list)
    for slot in plan_slots(histogram, 24, max_slack):
        for rank, token_index in product(
            range(slot.first_rank, slot.end_rank), range(slot.length)
        ):
            sequence_delta, chunk_index = divmod(
                rank - slot.first_rank, slot.per_sequence
            )
            assignment_counts[slot.size, rank, slot.skip + token_index] += 1
            offset = slot.first_offset + chunk_index * slot.length + token_index
            sequences[slot.first_sequence + sequence_delta].append(offset)
    assert assignment_counts == Counter(
        (size, *position)
        for size, count in histogram.items()
        for position in product(range(count), range(size))
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, offsets in sequences.items():
        assert sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 24
        assert 24 - len(offsets) <= max_slack or sequence_id == len(sequences) - 1


def test_documents_round_trip_through_packed_sequences(either_spark):
    rows = [(n, generate_text(n, n % 90)) for n in range(150)]
    rows += [(n, generate_text(0, 30)) for n in range(150, 250)]
    rows += [*make_edge_case_documents(), (300, " a" * 127), (301, " a" * 128)]
    packed_df = pack_documents(
        add_conflicting_columns(make_documents_df(either_spark, rows)),
        get_tokenizer_path(),
        128,
        0,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, 7).collect()
    }
    actual, unpadded_lengths = Counter(), Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.offset == unpadded_lengths[chunk.sequence_id]
            and chunk.offset in sequence.offsets
        )
        unpadded_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequence.ids, "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()
        indexed_tokens = enumerate(ids, chunk.start)
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in indexed_tokens
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert sorted(unpadded_lengths) == list(range(len(unpadded_lengths)))
    assert all(
        unpadded_lengths[sequence_id] >= 128 - MAX_SLACK
        for sequence_id in range(len(unpadded_lengths) - 1)
    )
    for sequence_id, size in unpadded_lengths.items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[size:].tolist() == [
            7
        ] * (128 - size)


def test_handles_empty_input(spark):
    assert pack_documents(
        make_documents_df(spark, []), get_tokenizer_path(), 128, 0
    ).isEmpty()
