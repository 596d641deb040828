"""Test the parity-sketch Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortyard.llm.arrays import splitmix64, lengths_to_offsets
from sortyard.llm.circles import TILE_SHINGLES
from sortyard.llm.components import find_connected_components
from sortyard.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from sortyard.llm.jaccard_links import JaccardJoin
from sortyard.llm.parity import JaccardThreshold, bit_sketch
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    replace_words,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support.sessions import TIGHT_LIMITS, create_session


def get_shingles(text, shingle_size):
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text)))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {words[start : start + shingle_size] for start in starts}


def least_reachable(nodes, edges):
    min_ids = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if min_ids[src] != min_ids[dst]
    ]:
        for src, dst in pending_edges:
            min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
    return min_ids


def cluster_brute_force(rows, shingle_size, threshold):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(eligible, 2)
        if len(left & right) * (1 + 1 / Fraction(str(threshold)))
        >= len(left) + len(right)
    ]
    component_ids = least_reachable(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_corpus():
    """Build groups with all, some or no similar pairs, a transitive chain and borderline pairs."""
    texts = ["one", "ONE", "one\ttwo", "one two\n", "one two three", "one\u00a0two"]
    texts += [generate_text(0, 90)] * 30
    texts += [replace_words(generate_text(1, 150), seed, 1) for seed in range(30)]
    texts += [
        replace_words(generate_text(2, 150), seed, seed % 5) for seed in range(40)
    ]
    for group_seed in range(4):
        texts += [
            replace_words(replace_words(generate_text(3, 200), group_seed, 6), seed, 1)
            for seed in range(10, 16)
        ]
    words = generate_text(4, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 150, 6)]
    for seed, (short_length, long_length) in enumerate(
        [(20, 23), (20, 24), (20, 25), (88, 103), (87, 103)]
    ):
        texts += [
            generate_text(10 + seed, short_length),
            generate_text(10 + seed, long_length),
        ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, 40)}" for seed in range(100, 120)
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_documents(),
        (-10, replace_words(generate_text(0, 90), 0, 1)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 0.85, 1]),
    st.randoms(),
)
def test_similar_sets_share_enough_blocking_keys(
    num_shared, split_ratio, threshold, rng
):
    num_differing = int(num_shared * (1 / Fraction(str(threshold)) - 1))
    tokens = splitmix64(np.arange(num_shared + num_differing) + rng.getrandbits(40))
    num_left_only = round(split_ratio * num_differing)
    sets = [
        np.sort(tokens[: num_left_only + num_shared]),
        np.sort(tokens[num_left_only:]),
    ]
    sizes = np.array([len(token_set) for token_set in sets])
    similarity = JaccardThreshold(threshold)
    offsets, keys = similarity.block_keys(
        lengths_to_offsets(sizes), np.concatenate(sets)
    )
    assert (
        len(np.intersect1d(*np.split(keys, offsets[1:2])))
        >= similarity.shared_keys(sizes).max()
    )
    assert (
        np.bitwise_count(bit_sketch(sets[0], 128) ^ bit_sketch(sets[1], 128)).sum()
        <= num_differing
    )
    assert similarity.connect(sets, 0).tolist() == [0, 0]


@pytest.mark.parametrize("settings", [{}, TIGHT_LIMITS | {TILE_SHINGLES.setting: 2000}])
def test_clusters_match_brute_force_with_single_or_multiple_tiles(spark, settings):
    documents_df = add_conflicting_columns(
        make_documents_df(create_session(spark, settings), make_corpus())
    )
    actual = cluster_near_duplicates(
        documents_df, shingle_words=4, threshold=0.85
    ).collect()
    assert to_multiset(actual) == to_multiset(
        cluster_brute_force(make_corpus(), 4, 0.85)
    )


def test_clusters_large_group_with_outliers_across_tiles(spark):
    rows = [
        (seed, replace_words(generate_text(30, 150), seed, 1 if seed % 4 else 4))
        for seed in range(300)
    ]
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), shingle_words=4, threshold=0.85
    ).collect()
    assert to_multiset(actual) == to_multiset(cluster_brute_force(rows, 4, 0.85))
    assert 1 < len({row.component_id for row in actual}) < 100


def test_keeps_min_id_per_cluster(spark):
    documents_df = add_conflicting_columns(make_documents_df(spark, make_corpus()))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.schema == documents_df.schema
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        (doc_id,)
        for doc_id, _, min_id in cluster_brute_force(make_corpus(), 5, 0.8)
        if doc_id == min_id
    )


@pytest.mark.parametrize("settings", [{}, TIGHT_LIMITS | {TILE_SHINGLES.setting: 2000}])
def test_join_returns_and_counts_each_similar_pair_once(spark, settings):
    base_text = generate_text(20, 120)
    rows = [
        *make_corpus(),
        (-20, base_text),
        (-20, base_text.replace("a", "A")),
        (900, base_text),
    ]
    rows.append((-20, replace_words(base_text, 0, 1)))
    shingle_sets = [(doc_id, frozenset(get_shingles(text, 5))) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(eligible, key=lambda row: -row[0])
    }

    def is_similar(left, right):
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    expected_pairs = [
        (
            *sorted((left_id, right_id)),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for (left, left_id), (right, right_id) in combinations(canonical_ids.items(), 2)
        if is_similar(left, right)
    ]
    expected_counts = [
        (
            doc_id,
            canonical_ids[shingles],
            sum(is_similar(shingles, other) for _, other in eligible) - 1,
        )
        for doc_id, shingles in eligible
    ]
    expected_counts += [
        (doc_id, None, 0)
        for doc_id, shingles in shingle_sets
        if not shingles or doc_id is None
    ]
    assert len(expected_pairs) > 500 and (-20, -20) in {
        pair[:2] for pair in expected_pairs
    }

    join = JaccardJoin(
        add_conflicting_columns(
            make_documents_df(create_session(spark, settings), rows)
        )
    )
    assert to_multiset(join.pairs().collect()) == to_multiset(expected_pairs)
    assert to_multiset(join.link_counts().collect()) == to_multiset(expected_counts)
    assert to_multiset(join.membership().collect()) == to_multiset(
        row[:2] for row in expected_counts
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.pairs().isEmpty() and join.link_counts().isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 150)), (7, 7)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(110)]
    component_ids = least_reachable(range(400), edges)
    result_df = find_connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
