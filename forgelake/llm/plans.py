"""Predefined pipelines that run the corpus operators on a dataset directory, with DuckDB equivalents where possible.

The directory contains ``documents`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lit,
    regexp_extract_all,
    sha2,
    size,
    to_json,
)

from forgelake.llm import (
    languages,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
)
from forgelake.llm.texts import WORD_PATTERN, text_or_empty
from forgelake.llm.token_counts import count_tokens, load_word_piece_vocabulary
from forgelake.sources.dataset import load

QUALITY_SCORE_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

_WORDS_SQL = rf"""
SELECT row_number() OVER () AS n, doc_id, source, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
FROM documents
"""


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label, with 20% of the labels ``held_out``."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = (
        load(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    score = quality_classifier.quality_score(
        quality_classifier.train_quality_model(docs, labels)
    )
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using a public 32,000-token vocabulary."""
    vocabulary = load_word_piece_vocabulary(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(load(spark, data_dir, "documents"), vocabulary)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, score and mixture, with 25% of the documents ``held_out``."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = languages.detect_language(
        languages.train_language_model(docs.where(~held_out))
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    mixture = to_json("found.mixture").alias("mixture")
    return scored.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        mixture,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.apply_rules(
        load(spark, data_dir, "documents"), reported=metric_names
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


RULE_VERDICTS_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
words AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
triples AS (
    SELECT n, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY n ORDER BY place)
),
repeated AS (SELECT n, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, triple) > 1),
covered AS (SELECT n, count(DISTINCT place + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY n),
measured AS (
    SELECT doc_id, docs.words, len(docs.words) AS n_words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.words, 0) AS n_repeat_words
    FROM docs LEFT JOIN covered USING (n)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
    AND 100 * n_dup_lines <= 30 * len(lines)
    AND word_chars BETWEEN 3 * n_words AND 10 * n_words
    AND 100 * n_symbols <= 10 * n_words
    AND 100 * len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) >= 80 * n_words
    AND 100 * len(list_filter(words, lambda w: w ~ '\P{{Ll}}*\p{{Lu}}\p{{Lu}}\P{{Ll}}*')) <= 50 * n_words
    AND 100 * len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) <= 90 * len(lines)
    AND 100 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) <= 30 * len(lines) AS kept
FROM measured
"""


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into chunks of up to 4,096 tokens using a public 49,408-token tokenizer that drops whitespace."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum in place of its token ids."""
    docs = load(spark, data_dir, "documents")
    chunks = (
        chunk_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack(chunks, packing.estimate_chunk_count(docs)).drop("salt")


def build_source_mix(docs: DataFrame) -> DataFrame:
    """Build a mix of 150% of the words in ``docs``, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return build_source_mix(load(spark, data_dir, "documents")).drop("key")


SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED (SELECT doc_id, source, len(words) AS size FROM ({_WORDS_SQL})),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, row_number() OVER (ORDER BY source NULLS LAST) - 1 AS place,
        {list(SOURCE_WEIGHTS)}[place % {len(SOURCE_WEIGHTS)} + 1] AS weight
    FROM docs GROUP BY source
),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT sum(source_size * ({MIX_BUDGET} - {MAX_EPOCHS} * is_full))::DOUBLE / sum(weight * (1 - is_full))
        FROM (SELECT *, (weight * level > {MAX_EPOCHS} * source_size)::INT AS is_full FROM sources)
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least({MAX_EPOCHS} * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = simhash.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that also occur under a smaller id; return word counts and a hash of the remaining words."""
    deduplicated = substrings.remove_duplicate_spans(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    return deduplicated.withColumn(
        "kept", regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    ).select(
        "row.doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
words AS MATERIALIZED (SELECT n, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
passages AS (
    SELECT n, doc_id, place, {" || ' ' || ".join(f"lead(word, {step}) OVER text" for step in range(13))} AS passage
    FROM words WINDOW text AS (PARTITION BY n ORDER BY place)
),
repeats AS (
    SELECT n, place FROM passages WHERE passage IS NOT NULL QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (SELECT DISTINCT n, place + step AS place FROM repeats, range(13) AS steps(step)),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (n, place) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (n)
"""
