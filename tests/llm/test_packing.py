"""Tests for tokenization, chunking and best-fit sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelake.llm import packing, plans
from forgelake.sources.dataset import load
from tests.compare import dataset_path
from tests.llm.corpora import corpus, edge_case_rows, random_text, count_rows


def reference_pieces(
    rows, tokenizer_name: str = "word_bpe_49k.json", max_tokens: int = 4096
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(plans.get_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def collect_validated_sequences(
    packed_rows: list, max_tokens: int = 4096
) -> dict[int, list]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit within ``max_tokens``."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= max_tokens
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bitset_pool_matches_list_based_best_fit(lengths, max_open):
    pool, free_spaces = packing.OpenSequencePool(12, max_open), []
    for length in lengths:
        free = min((free for free in free_spaces if free >= length), default=12)
        if free < 12:
            free_spaces.remove(free)
        if free > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open :],
                free - length,
            ]
        assert pool.place(length)[1] == 12 - free


def test_pool_evicts_fullest_sequence_first():
    pool = packing.OpenSequencePool(10, 2)
    assert [pool.place(length) for length in (9, 6, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


def test_packs_sample_corpus_losslessly_with_little_padding(spark):
    packed_rows = plans.packed_pieces(spark, dataset_path("sf0.01")).collect()
    expected = reference_pieces(
        load(spark, dataset_path("sf0.01"), "documents").collect()
    )
    assert sorted(chunk[:5] for chunk in packed_rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        len(collect_validated_sequences(packed_rows))
        <= 1.01 * sum(chunk.length for chunk in packed_rows) / 4096 + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(odd_docs, name, by_word):
    chunks_df = packing.tokenize_and_chunk(
        odd_docs, plans.get_tokenizer_path(name), 1, 500, by_word
    )
    packed_df = packing.pack(
        chunks_df, packing.estimate_chunk_count(odd_docs, 500), 500, open_sequences=4
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_pieces(edge_case_rows(), name, 500)
    )
    expected = {
        sequence_id: (
            b"".join(c.ids for c in chunks),
            [c.doc_id for c in chunks],
            [c.length for c in chunks],
        )
        for sequence_id, chunks in collect_validated_sequences(rows, 500).items()
    }
    assert {
        row.sequence_id: tuple(row[1:])
        for row in packing.assemble_sequences(packed_df).collect()
    } == expected


def test_splits_only_documents_exceeding_sequence_length(spark):
    chunks_df = plans.chunk_documents(
        corpus(
            spark, [(num_words, "a " * num_words) for num_words in (4095, 4096, 8191)]
        )
    )
    expected = [(4095, 4096), (4096, 1), (4096, 4096), (8191, 4096), (8191, 4096)]
    assert sorted(chunks_df.select("doc_id", "length").collect()) == expected


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id", "1 + id * id % 97 AS length", "'stale' AS offset"
    )
    packed_df = packing.pack(chunks_df, 40_000, 128)
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in collect_validated_sequences(packed_df.collect(), 128)
            }
        )
        == 5
    )
    assert count_rows(packed_df) == count_rows(
        packing.pack(chunks_df.repartition(7), 40_000, 128)
    )


def test_retokenizes_words_on_cache_miss(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 20)
    encoder = packing._CachingEncoder(
        Tokenizer.from_file(plans.get_tokenizer_path("word_bpe_49k.json")).to_str()
    )
    for seed in (1, 2, 1):
        texts = pa.array([random_text(seed, 40), "", random_text(3, 10)])
        assert all(
            map(np.array_equal, encoder.encode_by_word(texts), encoder.encode(texts))
        )


def test_handles_empty_corpus(spark, empty_corpus):
    assert plans.packed_pieces(spark, empty_corpus).collect() == []
