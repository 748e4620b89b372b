"""Mix sources to target weights using Sainte-Lague apportionment, with DataFrame operations only.

The output is allocated in blocks with a fixed word count (the "seats" of the apportionment): first across sources by
target, then across each source's shards by size, so every shard gets a whole number of blocks. Each shard sorts its
documents by a seeded hash and reads its quota of blocks from a seeded offset, wrapping around if the quota requires
it. Larger sources simply have more shards, so the largest window partition holds the documents of one shard, one row
per shard of a source, or one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from forgelake.llm.rows import row_key, join_decisions
from forgelake.llm.texts import word_count
from forgelake.operators.joins import materialize_lookup
from forgelake.sources.scratch import Scratch

_COPIES_PER_STEP = 65536


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights for :func:`mix_sources` by source. Unlisted sources, including null, get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights for :func:`mix_sources` round-robin to the sources, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 16,
    shard_docs: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document to reach the target source weights.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``key`` for every input row.

    ``budget`` times the total word count is split across sources by ``weight``, an expression evaluated on one row per
    source with ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources. ``taken`` is the number of words sampled, including repeats, and is a
    whole multiple of ``size`` except at the two ends of a shard's selected range.

    Null is treated as a regular source. Null or empty text has size 0 and is never sampled. Duplicate rows count as
    separate documents. The result depends on the rows and the ``seed``, not on row order or partitioning.
    """
    scratch = Scratch(docs.sparkSession)
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = docs.select(
        row_key("source"), struct("source").alias("party"), word_count().alias("size")
    )
    doc_sizes = scratch.save(_with_copy_numbers(doc_sizes))

    shard_count = ceil(count("*") / shard_docs).alias("shards")
    sources = (
        doc_sizes.groupBy("party")
        .agg(F.sum("size").alias("source_size"), shard_count)
        .select("*", "party.source")
    )
    sources = _add_source_targets(
        sources.withColumn("weight", weight), budget, max_epochs
    )
    total_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = apportion(sources.withColumn("house", total_blocks), "target", "party")
    sources = materialize_lookup(sources.withColumn("house", col("seats")), scratch)

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key", "copy")).join(
        sources.side, "party"
    )
    sharded = hashed.withColumn("shard", pmod("draw", "shards"))
    shards = sharded.groupBy("party", "shard", "house").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = apportion(shards, "shard_size", "shard", within=["party"])
    blocks_in_shard = greatest(ceil(col("shard_size") / block_words), lit(1))
    start = pmod(xxhash64(lit(seed), "party", "shard"), blocks_in_shard) * block_words
    stop = start + least(col("seats") * block_words, col("shard_size") * max_epochs)
    shard_ranges = quotas.select(
        "party", "shard", "shard_size", start.alias("start"), stop.alias("stop")
    )

    window = (
        Window.partitionBy("party", "shard")
        .orderBy("draw", "key", "copy")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = sharded.join(
        materialize_lookup(shard_ranges, scratch).side, ["party", "shard"]
    )
    doc_offsets = doc_offsets.withColumn(
        "before", F.sum("size").over(window) - col("size")
    )
    taken = _count_words_before("stop") - _count_words_before("start")
    return doc_offsets.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "source",
        "key",
    )


def resample_documents(docs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as :func:`mix_sources` sampled it, rounded to whole documents.

    Rows with no words are dropped. Rows with the same id, source and text split their sampled words equally.
    """
    copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    joined = join_decisions(
        docs, row_key("source"), allocations.groupBy("key").agg(copies.alias("copies"))
    )
    return joined.select("row", explode(array_repeat(lit(True), col("copies")))).select(
        "row.*"
    )


def apportion(
    df: DataFrame, weight_col: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``seats``, each row's Sainte-Lague allocation of the ``house`` total for its ``within`` group.

    Seats go to the highest quotients ``weight_col / (2 * seats + 1)``, with ties broken by the smallest ``name``. Each
    allocation lies within known bounds of the row's exact share, so only the few quotients between those bounds are
    ranked, however large the total.
    """
    group_window = Window.partitionBy(*within)
    share = coalesce(
        try_divide(weight_col, F.sum(weight_col).over(group_window)), lit(0.0)
    )
    margin = count("*").over(group_window) / 2
    lower_bound = greatest(floor(share * (col("house") - margin)), lit(0))
    upper_bound = ceil(share * (col("house") + margin))
    bounded = df.withColumns({"_certain": lower_bound, "_possible": upper_bound})
    candidates = bounded.withColumn("_held", explode(sequence("_certain", "_possible")))
    quotient_window = group_window.orderBy(
        desc(col(weight_col) / (2 * col("_held") + 1)), name
    )
    preallocated = F.sum(when(col("_held") == col("_certain"), col("_certain"))).over(
        group_window
    )
    is_selected = (
        row_number().over(quotient_window) <= col("house") - preallocated
    ) & (col(weight_col) > 0)
    seats = F.min("_certain") + count_if("_wins")
    return (
        candidates.withColumn("_wins", is_selected)
        .groupBy(*df.columns)
        .agg(seats.alias("seats"))
    )


def _with_copy_numbers(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` number that distinguishes duplicate rows.

    Duplicates are counted and regenerated in chunks to avoid shuffling them all into one partition.
    """
    chunk_starts = sequence(lit(1), "count", lit(_COPIES_PER_STEP))
    chunks = (
        rows.groupBy(*rows.columns).count().withColumn("first", explode(chunk_starts))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = sequence("first", least(col("first") + _COPIES_PER_STEP - 1, "count"))
    return chunks.repartition(num_partitions, *rows.columns, "first").select(
        *rows.columns, explode(numbers).alias("copy")
    )


def _add_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count using non-iterative water-filling.

    Sources reach their cap in order of capacity per unit of weight. Assuming that only the sources before a given one
    are capped yields a lower bound on the words per unit of weight, and the largest such bound is the true fill level.
    """
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    fill_window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "party")
    capped_words = F.sum(capacity).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum(weight).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    global_window = Window.partitionBy()
    remaining_words = budget * F.sum("source_size").over(global_window) - zeroifnull(
        capped_words
    )
    level = when(
        weight > 0,
        remaining_words
        / (F.sum(weight).over(global_window) - zeroifnull(capped_weight)),
    )
    target = least(capacity, zeroifnull(weight * F.max("level").over(global_window)))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _count_words_before(offset_col: str) -> Column:
    """Count a document's words before the offset in ``offset_col``, including repeats from shard wraparound."""
    offset_in_doc = try_mod(offset_col, "shard_size") - col("before")
    full_epochs = expr(f"{offset_col} div nullif(shard_size, 0)")
    return zeroifnull(
        full_epochs * col("size") + least(greatest(offset_in_doc, lit(0)), "size")
    )
