"""Word-splitting and batching utilities shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from xxhash import xxh3_64_intdigest

from forgelake.llm.workers import release_memory, distribute_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in blocks of about this size, so a task's memory usage depends only on its longest text.
BLOCK_BYTES = 1024**2
BLOCK_ROWS = 1024

Kernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Return the word count as a long, or 0 for null text."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def apply_text_kernel(
    kernel: Kernel,
    schema: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to one block of whole texts at a time, returning a struct column with the given ``schema``."""

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [kernel(texts[rows]) for rows in blocks(texts, block_bytes)]
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    distribute_library(SparkSession.active())
    return arrow_udf(evaluate, schema)(text_or_empty(text))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts of about ``block_bytes``. A minimum size per text caps the row count."""
    yield from slice_by_size(
        np.maximum(pc.binary_length(texts).to_numpy(), BLOCK_BYTES // BLOCK_ROWS),
        block_bytes,
    )
    release_memory()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def encode_utf8(strings: pa.Array, suffix: str = "") -> tuple[bytes, np.ndarray]:
    """Concatenate ``strings``, each followed by ``suffix``, and return the UTF-8 buffer and their byte offsets."""
    if suffix:
        strings = pc.binary_join_element_wise(
            strings, pa.scalar(suffix, strings.type), pa.scalar("", strings.type)
        )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    return joined[0].as_buffer().to_pybytes(), counts_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words, in order, and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """A block's words, dictionary-encoded as ``codes`` into ``distinct`` so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words and dictionary-encode them."""
        return cls.encode(*split_words(texts))

    @classmethod
    def encode(cls, words: pa.Array, counts: np.ndarray) -> "Words":
        """Dictionary-encode ``words``, where ``counts`` is the number of words in each text."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values`` (one integer per distinct word) over the words of each text."""
        return np.diff(
            counts_to_offsets(np.asarray(values)[self.codes])[
                counts_to_offsets(self.counts)
            ]
        )

    def where(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by the boolean ``mask``."""
        return Words(
            self.distinct, self.codes[np.repeat(mask, self.counts)], self.counts[mask]
        )
