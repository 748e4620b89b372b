"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each chunk is assigned in turn to the open sequence that fits it most tightly. The number of open sequences is capped;
when another is needed, the fullest is closed (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better
than First", 2001). The corpus is hash-partitioned into shards that are packed independently.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from forgelake.llm.texts import (
    BLOCK_BYTES,
    Words,
    blocks,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    text_or_empty,
)
from forgelake.llm.workers import distribute_library

MAX_TOKENS = 4096

# Each shard is processed in short runs sorted by descending length, so small chunks can fill sequences still open.
_PIECES_PER_RUN = 512
_RUNS_PER_SHARD = 16

_REMEMBERED_WORDS = 1_200_000
_BYTES_PER_CALL = 32 * 1024
_USUAL_BYTES_PER_TOKEN = 4

_encoders = WeakKeyDictionary()


class OpenSequencePool:
    """A pool of up to ``limit`` open sequences. Bit *n* of its bitset is set if any sequence has *n* tokens free."""

    def __init__(self, max_tokens: int, limit: int, first_id: int = 0):
        self._max_tokens = max_tokens
        self._vacancies = limit
        self._ids = count(first_id)
        self._bitset = 0
        self._with_free = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of ``length`` tokens to the best-fit sequence and return ``(sequence_id, offset)``."""
        if candidate_bits := self._bitset >> length:
            free_tokens = length + _lowest_set_bit(candidate_bits)
            sequence_id = self._take(free_tokens)
        else:
            free_tokens = self._max_tokens
            sequence_id = next(self._ids)
        if free_tokens > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._bitset))
            self._with_free[free_tokens - length].append(sequence_id)
            self._bitset |= 1 << free_tokens - length
            self._vacancies -= 1
        return sequence_id, self._max_tokens - free_tokens

    def _take(self, free_tokens: int) -> int:
        self._vacancies += 1
        if len(self._with_free[free_tokens]) == 1:
            self._bitset ^= 1 << free_tokens
        return self._with_free[free_tokens].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = MAX_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, its index ``piece``, the ``start`` and ``length`` of its token span in the document, and
    the token ``ids`` as little-endian uint32 values. A null or empty text yields only the EOS token. Duplicate rows get
    their own chunks; ``salt`` differs between nearby duplicates so that :func:`pack` spreads them across shards.

    ``by_word`` tokenizes each distinct word only once, which is several times faster. It produces the same ids as long
    as the tokenizer splits on whitespace and discards it.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_broadcast)
        for block in (
            batch[rows]
            for batch in batches
            for rows in blocks(batch["text"], 3 * BLOCK_BYTES)
        ):
            ids, lengths = (encoder.encode_by_word if by_word else encoder.encode)(
                block["text"]
            )
            ids = np.insert(ids, np.cumsum(lengths), eos_token_id)
            yield _build_chunk_batch(block["doc_id"], ids, lengths + 1, max_tokens)

    distribute_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary, salt long",
    )


def estimate_chunk_count(docs: DataFrame, max_tokens: int = MAX_TOKENS) -> int:
    """Estimate the number of chunks in ``docs`` from byte lengths, without tokenizing."""
    full_chunks = floor(
        octet_length(text_or_empty()) / (_USUAL_BYTES_PER_TOKEN * max_tokens)
    )
    return docs.agg(F.sum(1 + full_chunks)).first()[0] or 0


def pack(
    chunks: DataFrame,
    estimated_chunks: int,
    max_tokens: int = MAX_TOKENS,
    open_sequences: int = 256,
) -> DataFrame:
    """Pack ``chunks`` contiguously into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Each chunk's ``length`` must be between 1 and ``max_tokens``. ``estimated_chunks`` only sets the number of shards.
    Ties are broken by the chunks' other columns, so the result does not depend on input partitioning.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = xxhash64(struct("*"))
    run = pmod(row_hash, lit(estimated_chunks // _PIECES_PER_RUN + 1))
    hashed = chunks.select(
        struct("*").alias("piece"), run.alias("run"), row_hash.alias("draw")
    )
    sorted_chunks = (
        hashed.withColumn("shard", floor(col("run") / _RUNS_PER_SHARD))
        .repartition("shard")
        .sortWithinPartitions("run", desc("piece.length"), "draw")
        .select("piece", "shard")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["piece"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    pool = OpenSequencePool(max_tokens, open_sequences, shard << 32)
                assignments.append(pool.place(length))
            sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    distribute_library(chunks.sparkSession)
    schema = (
        sorted_chunks.select("piece")
        .schema.toNullable()
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the ordered chunk ``doc_ids`` and ``lengths`` for each ``sequence_id``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length")))
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(lengths)), chunks_per_doc)
    chunk_indices = concat_ranges(0, chunks_per_doc)
    sizes = np.minimum(max_tokens, lengths[doc_indices] - chunk_indices * max_tokens)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(sizes)).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    group_keys = doc_ids.fill_null(0).to_pandas()
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * max_tokens,
        "length": sizes,
        "ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
        "salt": group_keys.groupby(group_keys).cumcount().to_numpy()[doc_indices],
    }
    return pa.record_batch(columns)


class _CachingEncoder:
    """A tokenizer with a bounded per-word cache. Entries are never evicted, as common words tend to appear first."""

    def __init__(self, tokenizer_json: str):
        # Each task has a single core, so extra tokenizer threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        strings = texts.to_numpy(zero_copy_only=False)
        ids = [np.zeros(0, np.uint32)]
        lengths = []
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[rows].tolist(), add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but only tokenize words that are not cached."""
        words = Words.of(texts.cast(pa.string()))
        cache_matches = pc.index_in(self._words, words.distinct)
        hit_indices = cache_matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.distinct)), hit_indices)
        ids, lengths = self.encode(words.distinct.take(miss_indices))
        new_ids = pa.ListArray.from_arrays(counts_to_offsets(lengths), ids)
        ids_per_word = pa.concat_arrays(
            [self._ids.filter(cache_matches.is_valid()), new_ids]
        )
        ids_per_word = ids_per_word.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
        if free_slots := _REMEMBERED_WORDS - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, words.distinct.take(miss_indices[:free_slots])]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids[:free_slots]])
        return ids_per_word.take(words.codes).flatten().to_numpy(), words.total(
            pc.list_value_length(ids_per_word)
        )


def _get_encoder(tokenizer_broadcast: Broadcast) -> _CachingEncoder:
    """Return this Python worker's encoder. Its cache is reused across tasks until the broadcast is released."""
    if tokenizer_broadcast not in _encoders:
        _encoders[tokenizer_broadcast] = _CachingEncoder(tokenizer_broadcast.value)
    return _encoders[tokenizer_broadcast]
