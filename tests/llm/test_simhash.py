"""Tests for SimHash fingerprints and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forgelake.llm import plans
from forgelake.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from forgelake.sources.dataset import load
from tests.llm.corpora import corpus, random_text, count_rows, split_words


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, min(len(words), 1)))
    shingle_hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(shingle_hashes & np.uint64(1 << bit))
        > len(shingle_hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def all_close_pairs(nodes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_brute_force(spark, any_corpus):
    doc_hashes = [
        (row.doc_id, reference_simhash(row.text))
        for row in load(spark, any_corpus, "documents").collect()
    ]
    nodes = {simhash for _, simhash in doc_hashes}
    components = reference_components(nodes, all_close_pairs(nodes, 3))
    expected = Counter()
    for doc_id, simhash in doc_hashes:
        member_ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[simhash] and other_id is not None
        ]
        expected[doc_id, f"{simhash:016x}", min(member_ids, default=None)] += 1
    assert count_rows(plans.near_duplicates(spark, any_corpus)) == expected


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_salting_skewed_signatures_preserves_connected_components(
    spark, scratch, no_broadcast, distance
):
    rng, nodes = random.Random(distance), set()
    for base_hash in [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(6))]:
        for _ in range(70):
            perturbed_hash = base_hash ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
            nodes.add((perturbed_hash + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in nodes], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, scratch, block_size=4
    ).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, all_close_pairs(nodes, distance)
    )


def test_keeps_smallest_id_in_large_duplicate_cluster(spark, no_broadcast):
    text = random_text(1, 3000)
    rows = [
        *((n, text) for n in range(10, 300)),
        (5, f"{text.upper()} extra"),
        (None, text),
        (400, random_text(2, 50)),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(corpus(spark, rows)).collect()
    ) == [5, 400]


def test_deduplicates_edge_case_rows_without_modifying_them(odd_docs):
    expected = {
        row: 1
        for row in count_rows(odd_docs)
        if (split_words(row[1]) or row[0] == 3) and row[0] not in (12, None)
    }
    deduped_counts = count_rows(drop_near_duplicates(odd_docs, max_distance=0))
    assert {
        row: count for row, count in deduped_counts.items() if row[0] is not None
    } == expected
    assert [count for row, count in deduped_counts.items() if row[0] is None] == [1]
