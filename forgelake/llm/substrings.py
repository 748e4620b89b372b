"""Cross-document substring deduplication using prefix-partitioned suffix trees.

In a word-level suffix tree of the corpus, an internal node at depth *n* represents a repeated *n*-word passage, and the
leaves below it are its occurrences. The tree is too large for one machine, so it is built as independent subtrees,
following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011):

1. Count prefixes across the corpus, extending any prefix with too many suffixes by one word until each fits in memory.
   Assign these variable-length prefixes to evenly sized groups.
2. Build each group's subtree top-down, several words per step, pruning leaves as they appear.
3. Under each node that reaches the target depth, mark every occurrence as a duplicate except those with the smallest
   document id. Merge overlapping duplicates into maximal spans.

Tasks have no random access to the corpus, so each suffix is shuffled along with its words. To reduce shuffle size, a
suffix is keyed by its minimizer (the smallest prefix within its first *n* words) instead of its leading words. All
suffixes under a node at the target depth share that key. So do runs of adjacent suffixes in a text, which are shuffled
as a single *fragment*. Hashes are only used for partitioning: the trees compare actual words, so the result is exact.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from forgelake.llm.rows import row_key, join_decisions
from forgelake.llm.texts import (
    WORD_PATTERN,
    Words,
    blocks,
    counts_to_offsets,
    hash_strings,
    concat_ranges,
    run_starts,
    text_or_empty,
    encode_utf8,
)
from forgelake.llm.workers import release_memory, distribute_library
from forgelake.operators.joins import materialize_lookup, prepare_for_skew_join
from forgelake.sources.scratch import Scratch

# Maximum prefix length in words. A prefix is encoded as an integer: a leading 1, then one hash byte per word.
_PREFIX_WORDS = 4
# A prefix is hot if it would fill more than this fraction of a group.
_HOT_PREFIX_RATIO = 0.25
# Hot prefixes are tracked by slot to bound the lookup at any corpus size. Prefixes of up to three words get a dedicated
# slot; longer ones share slots modulo this prime. A false positive only causes an unnecessary split.
_OWN_SLOTS, _SHARED_SLOTS = 2**25, 4194301

_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("digest", "<i8"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("is_split", "?"),
    ]
)
_FRAGMENT_DTYPE = np.dtype(
    [("group", "<i4"), ("header", _HEADER_DTYPE), ("begin", "<i8"), ("end", "<i8")]
)
_REPEATS_SCHEMA = "doc_id long, digest long, start long, end long, passage binary"
_WORD_SPLIT_PATTERN = re.compile(f"({WORD_PATTERN})")


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 13, words_per_group: int = 1_500_000
) -> DataFrame:
    """Return each input ``row`` as a struct, with its removed ``spans``, ``n_removed`` and the cleaned ``text``.

    A word is removed if it is part of ``min_words`` consecutive words that also appear in an input document with a
    smaller id. ``spans`` holds the maximal removed ranges as word offsets, from ``start`` (inclusive) to ``end``
    (exclusive). Whitespace after a removed word is also removed. All other text is preserved, and null text stays null.

    Passages repeated only within one id are kept, so duplicate rows produce identical output. Rows with a null id are
    left unchanged and do not affect other rows. ``words_per_group`` is the input size of each subtree and determines
    task memory usage, at roughly 100 bytes per word.
    """
    with Scratch(docs.sparkSession) as scratch:
        docs_with_spans = join_decisions(
            docs,
            row_key(),
            find_maximal_repeats(docs, min_words, words_per_group, scratch),
        )
    has_spans = isnotnull("spans")
    empty_spans = array().cast(docs_with_spans.schema["spans"].dataType)
    cleaned_text = arrow_udf(_remove_spans, "string")(
        when(has_spans, text_or_empty("row.text")), "spans"
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs_with_spans.select(
        "row",
        coalesce("spans", empty_spans).alias("spans"),
        zeroifnull(n_removed).alias("n_removed"),
        coalesce(cleaned_text, "row.text").alias("text"),
    )


def deduplicate_substrings(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Clean each text with :func:`remove_duplicate_spans` and drop rows whose words were all removed."""
    cleaned = remove_duplicate_spans(docs, min_words)
    first_span = get("spans", 0)
    has_trailing_words = (
        regexp_count(col("row.text"), lit(WORD_PATTERN)) > first_span["end"]
    )
    has_words_left = when(
        (size("spans") == 1) & (first_span["start"] == 0), has_trailing_words
    ).otherwise(True)
    updated_row = col("row").withField("text", col("text"))
    return (
        cleaned.where(has_words_left).select(updated_row.alias("row")).select("row.*")
    )


def find_maximal_repeats(
    docs: DataFrame, min_words: int, words_per_group: int, scratch: Scratch
) -> DataFrame:
    """Return the ``key`` and sorted duplicate ``spans`` of each document that repeats passages from a smaller id."""
    distribute_library(docs.sparkSession)
    texts = (
        docs.where(isnotnull("doc_id"))
        .select(row_key(), text_or_empty().alias("text"))
        .select("key.*", "text")
    )
    partitioner = docs.sparkSession.sparkContext.broadcast(
        partition_prefixes(texts, min_words, words_per_group, scratch)
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_fragments(batch, min_words, partitioner.value)
            for batch in batches
        )

    def find_group_repeats(payloads: pa.Table) -> pa.Table:
        repeats = _find_subtree_repeats(payloads, min_words)
        release_memory()
        return repeats

    payloads = texts.mapInArrow(
        serialize_batches, "group int, headers binary, words binary"
    )
    # Groups are evenly sized, so assign them to partitions round-robin instead of by hash.
    payloads = payloads.repartitionById(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "group"
    )
    candidates = scratch.save(
        payloads.groupBy("group").applyInArrow(find_group_repeats, _REPEATS_SCHEMA)
    )

    # A salted prefix has subtrees in several groups. Merge their target-depth nodes by passage text.
    unresolved = candidates.where(isnotnull("passage"))
    owners = prepare_for_skew_join(
        unresolved.groupBy("passage").agg(F.min("doc_id").alias("owner"))
    )
    resolved = (
        unresolved.join(owners, "passage")
        .where(col("doc_id") > col("owner"))
        .select(*candidates.columns)
    )
    repeats = (
        candidates.where(isnull("passage")).union(resolved).drop("passage").distinct()
    )

    doc_window = Window.partitionBy("doc_id", "digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = repeats.withColumn(
        "gap", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = with_gap_flag.withColumn(
        "run",
        count_if("gap").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = runs.groupBy("doc_id", "digest", "run").agg(span.alias("span"))
    spans_by_doc = spans.groupBy("doc_id", "digest").agg(
        array_sort(collect_list("span")).alias("spans")
    )
    return spans_by_doc.select(struct("doc_id", "digest").alias("key"), "spans")


@dataclass(frozen=True)
class PrefixPartition:
    """Assigns suffixes to ``groups``, given the sorted hot-prefix slots (``crowded``) and salt counts (``parts``)."""

    groups: int
    prefix_words: int
    crowded: np.ndarray
    parts: np.ndarray

    def locate(
        self, prefixes: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group for each full-length prefix, keyed by its shortest leading part that is not hot.

        Prefixes that are still hot at full length (e.g. boilerplate) are spread across several groups using ``salts``.
        The second returned array flags these salted prefixes.
        """
        keys = prefixes.copy()
        salt_counts = np.ones(len(prefixes), np.int64)
        pending = np.arange(len(prefixes))
        for dropped_words in reversed(range(self.prefix_words)):
            keys[pending] = prefix = prefixes[pending] >> 8 * dropped_words
            slots = np.where(
                prefix < _OWN_SLOTS, prefix, _OWN_SLOTS + prefix % _SHARED_SLOTS
            )
            slot_idx = np.searchsorted(self.crowded, slots)
            is_hot = np.searchsorted(self.crowded, slots, "right") > slot_idx
            pending = pending[is_hot]
            slot_idx = slot_idx[is_hot]
        salt_counts[pending] = self.parts[slot_idx]
        hashes = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
        ).view(np.int64)
        return (hashes + salts % salt_counts) % self.groups, salt_counts > 1


def partition_prefixes(
    texts: DataFrame, min_words: int, words_per_group: int, scratch: Scratch
) -> PrefixPartition:
    """Build a partitioner from the number of words shuffled per prefix, extending only the hot prefixes."""

    def compute_fragment_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch["text"][rows] for batch in batches for rows in blocks(batch["text"])
        ):
            _, sizes, prefixes = _split_into_fragments(Words.of(block), min_words)
            yield pa.record_batch({"prefix": prefixes, "words": sizes})

    fragments = scratch.save(
        texts.select("text").mapInArrow(
            compute_fragment_sizes, "prefix long, words long"
        )
    )
    prefix_words = min(_PREFIX_WORDS, min_words)
    hot_threshold = _HOT_PREFIX_RATIO * words_per_group
    levels, candidates = [], fragments
    for dropped_words in reversed(range(prefix_words)):
        truncated = shiftright("prefix", 8 * dropped_words)
        sizes = candidates.groupBy(truncated.alias("crowded")).agg(
            ceil(F.sum("words") / hot_threshold).alias("parts")
        )
        hot_prefixes = materialize_lookup(sizes.where(col("parts") > 1), scratch)
        levels.append(hot_prefixes.rows)
        candidates = fragments.join(
            hot_prefixes.side, truncated == col("crowded"), "left_semi"
        )
    prefix = col("crowded")
    slot = when(prefix < _OWN_SLOTS, prefix).otherwise(
        _OWN_SLOTS + prefix % _SHARED_SLOTS
    )
    slots = (
        reduce(DataFrame.union, levels)
        .groupBy(slot.alias("slot"))
        .agg(F.max("parts").cast("int").alias("parts"))
    )
    slot_table = slots.toArrow().sort_by("slot")
    total_words = fragments.agg(F.sum("words")).first()[0] or 0
    num_groups = total_words // words_per_group + 1
    return PrefixPartition(
        num_groups,
        prefix_words,
        slot_table["slot"].to_numpy(),
        slot_table["parts"].to_numpy(),
    )


def _split_into_fragments(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offset, word count and prefix of each run of adjacent suffixes that share a minimizer."""
    prefix_words = min(_PREFIX_WORDS, min_words)
    symbols = (hash_strings(words.distinct) >> np.uint64(56)).view(np.int64)[
        words.codes
    ]
    prefixes = np.ones(len(symbols), np.int64)
    for offset in range(prefix_words):
        prefixes = prefixes << 8 | np.roll(symbols, -offset)
    # Compute a sliding-window minimum by doubling the covered width on each pass.
    window_size = min_words - prefix_words + 1
    covered = 1
    while step := min(covered, window_size - covered):
        prefixes = np.minimum(prefixes, np.roll(prefixes, -step))
        covered = covered + step
    suffixes = concat_ranges(
        counts_to_offsets(words.counts)[:-1],
        np.maximum(words.counts - min_words + 1, 0),
    )
    starts = run_starts(prefixes[suffixes], words.rows[suffixes])
    return (
        suffixes[starts],
        np.diff(starts, append=len(suffixes)) + min_words - 1,
        prefixes[suffixes[starts]],
    )


def _assign_fragment_groups(
    block: pa.RecordBatch, min_words: int, partitioner: PrefixPartition
) -> tuple[np.ndarray, bytes]:
    """Return each fragment's ``group``, ``header`` and byte range, and the space-delimited word buffer they index."""
    words = Words.of(block["text"])
    starts, sizes, prefixes = _split_into_fragments(words, min_words)
    row_idx = words.rows[starts]
    fragments = np.zeros(len(starts), _FRAGMENT_DTYPE)
    headers = fragments["header"]
    headers["doc_id"], headers["digest"] = (
        block["doc_id"].to_numpy()[row_idx],
        block["digest"].to_numpy()[row_idx],
    )
    headers["start"], headers["words"] = (
        starts - counts_to_offsets(words.counts)[row_idx],
        sizes,
    )
    # Include the offset within the block in the salt so that identical rows do not all land in one group.
    fragments["group"], headers["is_split"] = partitioner.locate(
        prefixes, headers["doc_id"] ^ headers["digest"] ^ starts
    )
    buffer, byte_offsets = encode_utf8(words.distinct.take(words.codes), " ")
    fragments["begin"], fragments["end"] = (
        byte_offsets[starts],
        byte_offsets[starts + sizes],
    )
    return fragments, buffer


def _serialize_fragments(
    batch: pa.RecordBatch, min_words: int, partitioner: PrefixPartition
) -> pa.RecordBatch:
    """Serialize fragments into one payload per group. Words are compressed here because the shuffle codec is weak."""
    fragment_arrays, buffer = [], b""
    for rows in blocks(batch["text"]):
        fragments, block_buffer = _assign_fragment_groups(
            batch[rows], min_words, partitioner
        )
        for field in ("begin", "end"):
            fragments[field] += len(buffer)
        fragment_arrays, buffer = [*fragment_arrays, fragments], buffer + block_buffer
    fragments = np.concatenate(fragment_arrays)
    fragments = fragments[np.argsort(fragments["group"], kind="stable")]
    group_starts = run_starts(fragments["group"])
    compress = zstandard.ZstdCompressor(level=1).compress
    headers, texts = [], []
    for start, stop in pairwise([*group_starts.tolist(), len(fragments)]):
        group_fragments = fragments[start:stop]
        byte_ranges = zip(
            group_fragments["begin"].tolist(), group_fragments["end"].tolist()
        )
        headers.append(group_fragments["header"].tobytes())
        texts.append(
            compress(b"".join([buffer[begin:end] for begin, end in byte_ranges]))
        )
    payload_columns = {
        "headers": pa.array(headers, pa.binary()),
        "words": pa.array(texts, pa.binary()),
    }
    return pa.record_batch(
        {"group": fragments["group"][group_starts], **payload_columns}
    )


def _find_subtree_repeats(payloads: pa.Table, min_words: int) -> pa.Table:
    """Find the duplicate spans in one group. Candidates that need a cross-group check include their ``passage``."""
    headers = np.frombuffer(b"".join(payloads["headers"].to_numpy()), _HEADER_DTYPE)
    buffer = b"".join(
        map(zstandard.ZstdDecompressor().decompress, payloads["words"].to_numpy())
    )
    offsets = np.flatnonzero(
        np.insert(np.frombuffer(buffer, np.uint8) == ord(" "), 0, True)
    )
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, buffer))],
    )
    symbols = pc.dictionary_encode(
        words, memory_pool=pa.system_memory_pool()
    ).indices.to_numpy()

    fragment_starts = counts_to_offsets(headers["words"])[:-1]
    n_suffixes = headers["words"] - min_words + 1
    suffixes = concat_ranges(fragment_starts, n_suffixes)
    fragment_idx = np.repeat(np.arange(len(headers)), n_suffixes)
    is_split = headers["is_split"][fragment_idx]
    leaves, node_offsets = find_suffix_nodes_below_depth(
        symbols, suffixes, min_words, is_split
    )
    doc_ids = headers["doc_id"][fragment_idx[leaves]]
    is_repeat = np.zeros(len(suffixes), bool)
    is_repeat[leaves] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, node_offsets),
        np.diff(node_offsets, append=len(leaves)),
    )

    runs = run_starts(is_repeat, fragment_idx)
    run_lengths = np.diff(runs, append=len(suffixes))[is_repeat[runs]]
    runs = runs[is_repeat[runs]]
    unresolved = np.flatnonzero(is_split & ~is_repeat)
    output_idx = np.concatenate([runs, unresolved])
    output_headers = headers[fragment_idx[output_idx]]
    starts = (
        output_headers["start"]
        + suffixes[output_idx]
        - fragment_starts[fragment_idx[output_idx]]
    )
    passages = [
        buffer[offsets[word_idx] : offsets[word_idx + min_words]]
        for word_idx in suffixes[unresolved].tolist()
    ]
    columns = {
        "doc_id": output_headers["doc_id"],
        "digest": output_headers["digest"],
        "start": starts,
        "end": starts
        + np.concatenate([run_lengths, np.ones(len(unresolved), np.int64)])
        + min_words
        - 1,
        "passage": pa.array([None] * len(runs) + passages, pa.binary()),
    }
    return pa.table(columns)


def find_suffix_nodes_below_depth(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int, keep_singleton: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of the given ``suffixes`` of ``symbols`` top-down and group them by their node at ``depth``.

    Returns the suffix indices ordered by node, and each node's start offset in that array. Each step splits every node
    on as many additional symbols as can be packed into a long with the node index. A suffix that is alone in its node
    is a leaf and is pruned unless it is flagged in ``keep_singleton``.
    """
    leaves = np.arange(len(suffixes))
    node_offsets = np.zeros(min(1, len(suffixes)), np.int64)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    current_depth = 0
    while current_depth < depth and len(leaves):
        step = min(
            depth - current_depth,
            (63 - (len(node_offsets) - 1).bit_length()) // symbol_bits,
        )
        paths = np.repeat(
            np.arange(len(node_offsets)), np.diff(node_offsets, append=len(leaves))
        )
        starts = suffixes[leaves]
        for offset in range(current_depth, current_depth + step):
            paths = paths << symbol_bits | symbols[starts + offset]
        order = np.argsort(paths)
        leaves = leaves[order]
        child_offsets = run_starts(paths[order])
        sizes = np.diff(child_offsets, append=len(leaves))
        is_internal = (sizes > 1) | keep_singleton[leaves[child_offsets]]
        leaves = leaves[np.repeat(is_internal, sizes)]
        node_offsets = counts_to_offsets(sizes[is_internal])[:-1]
        current_depth += step
    return leaves, node_offsets


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_text(text: str, text_spans: list[dict]) -> str:
        parts = _WORD_SPLIT_PATTERN.split(text)
        bounds = [
            0,
            *(2 * span[field] + 1 for span in text_spans for field in ("start", "end")),
            None,
        ]
        return "".join(
            "".join(parts[start:stop]) for start, stop in zip(bounds[::2], bounds[1::2])
        )

    block_pairs = (
        zip(texts[rows].to_pylist(), spans[rows].to_pylist())
        for rows in blocks(texts.fill_null(""))
    )
    cleaned = (
        [text_spans and clean_text(text, text_spans) for text, text_spans in pairs]
        for pairs in block_pairs
    )
    return pa.concat_arrays([pa.array(block, pa.string()) for block in cleaned])
