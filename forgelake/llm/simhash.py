"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance *d* has a segment that differs
in at most one bit. Each segment is indexed once per bit with that bit masked out, which guarantees that the pair shares
a signature (Zhang et al., "HmSearch", 2013). For d = 3 a signature keeps 31 bits, versus 16 for an exact-segment
index, so there are far fewer false candidates and still no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forgelake.llm.rows import row_key, join_decisions
from forgelake.llm.texts import (
    counts_to_offsets,
    apply_text_kernel,
    concat_ranges,
    slice_by_size,
    split_words,
    encode_utf8,
)
from forgelake.llm.workers import distribute_library
from forgelake.operators.graphs import connected_components
from forgelake.operators.joins import materialize_lookup, prepare_for_skew_join
from forgelake.sources.scratch import Scratch

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_COMPARISONS_PER_BATCH = 1024**2


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Shingles are ASCII-lowercased words joined by a single space. A text with fewer than ``shingle_words`` words is
    treated as one shingle. Returns 0 for null text or text with no words.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        words, word_counts = split_words(pc.ascii_lower(texts))
        (buffer, byte_offsets), text_offsets = encode_utf8(
            words, " "
        ), counts_to_offsets(word_counts)
        n_shingles = np.where(
            word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
        )
        word_idx = concat_ranges(text_offsets[:-1], n_shingles)
        row_idx = np.repeat(np.arange(len(texts)), n_shingles)
        starts = byte_offsets[word_idx]
        ends = (
            byte_offsets[
                np.minimum(word_idx + shingle_words, text_offsets[row_idx + 1])
            ]
            - 1
        )
        hashes = [
            xxh64_intdigest(buffer[start:end], _SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        # Count set bits one byte position at a time, using a per-text histogram of byte values.
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        bin_offsets = row_idx * 256
        histograms = [
            np.bincount(bin_offsets + octet, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            for octet in octets
        ]
        is_set = (
            2 * np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
            > n_shingles[:, None]
        )
        return {
            "bits": np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
        }

    return apply_text_kernel(compute_fingerprints, "bits long", text)["bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group`` and ``key`` for every row of ``docs``.

    Two rows are connected if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the row's connected component, and is null only if all of its ids are null.
    ``group`` uniquely identifies the component even when ids are null or duplicated. Null texts and texts with no words
    all belong to the same component.
    """
    scratch = Scratch(docs.sparkSession)
    hashed_docs = scratch.save(
        docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    with Scratch(docs.sparkSession) as temp_scratch:
        # Collapse identical fingerprints into a single graph node.
        nodes = temp_scratch.save(
            hashed_docs.groupBy("fingerprint").agg(F.min("key.doc_id").alias("doc_id"))
        )
        components = connected_components(
            find_near_duplicate_edges(
                nodes.select("fingerprint"), max_distance, temp_scratch
            ),
            temp_scratch,
        )
        grouped = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint", "doc_id", coalesce("component", "fingerprint").alias("group")
        )
        component_ids = grouped.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        labels = materialize_lookup(
            grouped.drop("doc_id").join(prepare_for_skew_join(component_ids), "group"),
            scratch,
        )
    return hashed_docs.join(labels.side, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id", "group", "key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken by row content, and exact duplicates are reduced to one row. Retained rows are unchanged.
    """
    members = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", "key")
        .count()
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_keys = prepare_for_skew_join(
        members.groupBy("group").agg(min_key.alias("keeper"))
    )
    decisions = members.join(canonical_keys, "group").select(
        "key", "count", (col("key") == col("keeper")).alias("stays")
    )
    flagged = join_decisions(
        docs, row_key(), decisions.where(~col("stays") | (col("count") > 1))
    )
    deduplicated = (
        flagged.where("stays")
        .groupBy("key")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return (
        flagged.where(isnull("stays"))
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch, block_size: int = 256
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct ``fingerprint`` values into near-duplicate components.

    Fingerprints that share a signature are salted into blocks of about ``block_size``. Each pair of blocks gets its own
    join key, which spreads a hot signature across many tasks. Tasks emit a spanning forest instead of every pair within
    ``max_distance``; the connected components are the same.
    """
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    masks = array(*[lit(mask).cast("long") for mask in _signature_masks(max_distance)])
    variants = fingerprints.repartition(num_partitions, "fingerprint").select(
        "*", posexplode(masks).alias("wildcard", "mask")
    )
    variants = variants.select(
        "fingerprint",
        "wildcard",
        col("fingerprint").bitwiseAND(col("mask")).alias("rest"),
    )
    signature_cols = ["wildcard", "rest"]
    collisions = variants.groupBy(*signature_cols).count().where(col("count") > 1)
    collisions = materialize_lookup(
        collisions.select(
            *signature_cols, ceil(col("count") / block_size).alias("blocks")
        ),
        scratch,
    )
    blocks = scratch.save(
        variants.join(collisions.side, signature_cols)
        .groupBy(
            *signature_cols,
            "blocks",
            pmod(xxhash64("fingerprint"), "blocks").alias("block"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    high_blocks = sequence("block", col("blocks") - 1)
    low_blocks = sequence(lit(0), "block")
    left = blocks.select(
        *signature_cols, "block", explode(high_blocks), "members"
    ).toDF(*signature_cols, "low", "high", "left")
    right = blocks.select(
        *signature_cols, explode(low_blocks), "block", "members"
    ).toDF(*signature_cols, "low", "high", "right")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                pc.list_value_length(column).to_numpy().astype(np.int64)
                for column in batch.columns
            ]
            for rows in slice_by_size(sizes[0] * sizes[1], _COMPARISONS_PER_BATCH):
                yield _spanning_forest(
                    *_find_pairs_within_distance(
                        batch["left"][rows], batch["right"][rows], max_distance
                    )
                )

    distribute_library(fingerprints.sparkSession)
    candidates = left.join(right, [*signature_cols, "low", "high"]).select(
        "left", "right"
    )
    return candidates.mapInArrow(verify_candidates, "a long, b long")


def _signature_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per bit, selecting the other bits in that bit's segment."""
    segments = [
        segment.tolist()
        for segment in np.array_split(np.arange(64), max_distance // 2 + 1)
    ]
    masks = [
        sum(1 << bit for bit in segment if bit != wildcard)
        for segment in segments
        for wildcard in segment
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_pairs_within_distance(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    row_idx = pc.list_parent_indices(left).to_numpy()
    right_sizes = pc.list_value_length(right).to_numpy()
    a = np.repeat(left.flatten().to_numpy(), right_sizes[row_idx])
    b = right.flatten().to_numpy()[
        concat_ranges(counts_to_offsets(right_sizes)[row_idx], right_sizes[row_idx])
    ]
    is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return a[is_match], b[is_match]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique([a, b], return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
