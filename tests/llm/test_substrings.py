"""Tests for substring deduplication using partitioned suffix trees."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import plans
from forgelake.llm.substrings import (
    _split_into_fragments,
    find_suffix_nodes_below_depth,
    deduplicate_substrings,
    partition_prefixes,
    remove_duplicate_spans,
)
from forgelake.llm.texts import Words
from tests.compare import assert_matches_sql
from tests.llm.corpora import corpus, random_text, count_rows, split_words


def brute_force_deduplicate(rows: list[tuple], ngram_size: int) -> list[list[str]]:
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text, *_ in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            doc_ids_by_ngram[ngram].append(doc_id)
    min_doc_ids = {ngram: min(ids) for ngram, ids in doc_ids_by_ngram.items()}
    deduplicated = []
    for doc_id, text, *_ in rows:
        duplicate_starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed_positions
            ]
        )
    return deduplicated


def test_removed_words_match_sql(spark, any_corpus):
    assert_matches_sql(
        plans.repeated_passages(spark, any_corpus),
        any_corpus,
        plans.REPEATED_PASSAGES_SQL,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2**24]), min_size=8, max_size=80), st.integers(1, 8)
)
def test_suffix_nodes_below_depth_match_duplicate_ngrams(symbols, depth):
    suffixes = np.arange(len(symbols) - depth + 1)
    suffixes_by_prefix = defaultdict(set)
    for suffix in suffixes:
        suffixes_by_prefix[tuple(symbols[suffix : suffix + depth])].add(suffix)
    leaves, node_offsets = find_suffix_nodes_below_depth(
        np.array(symbols), suffixes, depth, np.zeros(len(suffixes), bool)
    )
    actual = [set(node) for node in np.split(leaves, node_offsets)[1:]]
    assert actual == [
        node for _, node in sorted(suffixes_by_prefix.items()) if len(node) > 1
    ]


@pytest.mark.parametrize(("size", "group_words"), [(13, 600), (5, 200), (2, 300)])
def test_matches_brute_force_with_small_groups_and_boilerplate(
    spark, no_broadcast, size, group_words
):
    rng = random.Random(size)
    boilerplate = random_text(0, 20)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) + f" {random_text(n, 9)}"
        for n in range(1, 150)
    ]
    rows = [
        (rng.randrange(120), f"{text} {boilerplate}" if n % 3 else text)
        for n, text in enumerate(texts)
    ]
    cleaned = remove_duplicate_spans(corpus(spark, rows), size, group_words).collect()
    expected = [
        (*row, tuple(retained_words))
        for row, retained_words in zip(rows, brute_force_deduplicate(rows, size))
    ]
    assert Counter(
        (*row.row[:2], tuple(split_words(row.text))) for row in cleaned
    ) == Counter(expected)


def test_skewed_prefixes_are_extended_and_split_to_balance_groups(spark, scratch):
    texts = [
        random_text(0, 100) if n % 3 == 0 else random_text(n, 100) for n in range(1500)
    ]
    partitioner = partition_prefixes(
        corpus(spark, enumerate(texts)), 13, 10_000, scratch
    )
    assert {min(int(slot).bit_length() // 8, 3) for slot in partitioner.crowded} == {
        1,
        2,
        3,
    }
    _, sizes, prefixes = _split_into_fragments(Words.of(pa.array(texts)), 13)
    groups, is_split = partitioner.locate(
        prefixes, np.random.default_rng(0).integers(2**40, size=len(sizes))
    )
    assert is_split.mean() == pytest.approx(1 / 3, abs=0.1)
    assert np.bincount(groups, sizes).max() <= 2.5 * 10_000


def test_removes_maximal_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "a b c d e"),
        (2, "x y z"),
        (3, " keep\n\na b\tc d e  x y z this\nb c d\n"),
        (4, "a b q a b q"),
    ]
    cleaned = {
        row.row.doc_id: row[1:]
        for row in remove_duplicate_spans(corpus(spark, rows), 3).collect()
    }
    assert cleaned[3] == ([(1, 9), (10, 13)], 11, " keep\n\nthis\n")
    assert [cleaned[n] for n in (1, 2, 4)] == [
        ([], 0, rows[n - 1][1]) for n in (1, 2, 4)
    ]


def test_preserves_edge_case_columns_and_drops_fully_duplicated_docs(spark, odd_docs):
    duplicate_df = odd_docs.where("doc_id = 1").withColumn(
        "doc_id", odd_docs.doc_id + 500
    )
    rows = odd_docs.union(duplicate_df).collect()
    expected = Counter()
    for row, retained_words in zip(rows, brute_force_deduplicate(rows, 13)):
        if row.doc_id != 501:
            expected[row.doc_id, row.text and " ".join(retained_words), *row[2:]] += 1
    cleaned = count_rows(
        deduplicate_substrings(odd_docs.union(duplicate_df))
    ).elements()
    assert (
        Counter(
            (doc_id, text and " ".join(split_words(text)), *rest)
            for doc_id, text, *rest in cleaned
        )
        == expected
    )
