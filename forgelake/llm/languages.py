"""Language identification with support for multilingual documents.

A document is modeled as a mixture: each word is drawn from one language, whose character n-grams give the word's
likelihood. Expectation-maximization (EM) estimates the proportion of every language in the document. Languages are then
selected in descending order of proportion while the gain in log-likelihood exceeds the penalty. A background component,
``und``, has a uniform n-gram distribution and accounts for words that match no trained language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from forgelake.llm.texts import (
    BLOCK_BYTES,
    Words,
    blocks,
    counts_to_offsets,
    apply_text_kernel,
    text_or_empty,
    encode_utf8,
)
from forgelake.llm.workers import distribute_library

UNDETERMINED = "und"

# A model stores one value per language and hash bucket, so these two constants bound its size.
MAX_LANGUAGES = 256
_NUM_BUCKETS = 2**16

_MAX_NGRAM_LENGTH = 4
_SMOOTHING_WEIGHT = 0.01
# Likelihood floor that limits how much a single word, such as a name, URL or typo, can count against a language.
_MIN_LIKELIHOOD = 1e-4
_EM_STEPS, _EM_TOLERANCE = 30, 2e-3


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket n-gram log-probabilities for each of ``languages`` (most frequent first), followed by ``und``."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on every ``text`` with a ``lang``. Languages whose texts have no letters are omitted."""
    labeled_df = docs.where(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    top_languages = (
        labeled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in top_languages.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts[languages.index(language.as_py())] += sum(
                    _ngram_counts(texts[rows]) for rows in blocks(texts)
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "seen": counts.ravel()[nonzero_indices]}
        )

    distribute_library(docs.sparkSession)
    partial_counts = labeled_df.mapInArrow(
        count_partition_ngrams, "cell long, seen double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["seen"].to_numpy()
    trained_indices = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[trained_indices] / counts[trained_indices].sum(
        axis=1, keepdims=True
    )
    uniform = np.full((1, _NUM_BUCKETS), 1 / _NUM_BUCKETS)
    smoothed = np.vstack(
        [(1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * uniform, uniform]
    )
    return LanguageModel(
        [languages[i] for i in trained_indices], np.log(smoothed).astype(np.float32)
    )


def detect_language(
    model: LanguageModel, text: Column | str = "text", penalty: float = 3.0
) -> Column:
    """Return a struct of the full text's primary ``lang``, its ``score``, and the ``mixture`` of selected languages.

    The primary language is always a trained one. The score is its proportion, so it is low for multilingual text and
    unknown scripts. The mixture maps languages to proportions that sum to 1; each language costs ``penalty`` times the
    logarithm of the word count. Ties go to the more frequent language. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with score 0 and an empty mixture.
    """
    bc_model = SparkSession.active().sparkContext.broadcast(model)
    schema = "lang string, score double, mixture map<string, double>"
    block_bytes = BLOCK_BYTES * 8 // max(8, len(model.languages))
    return apply_text_kernel(
        lambda texts: _detect_language_batch(bc_model.value, texts, penalty),
        schema,
        text,
        block_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Filter ``docs`` to the rows whose primary language has a proportion of at least ``min_score``.

    Texts without letters are always dropped. A model with no languages cannot score the rest, so they are all kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = detect_language(model)
    return docs.where(
        (F.size(prediction["mixture"]) > 0) & (prediction["score"] >= min_score)
    )


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hash buckets per n-gram length, each n-gram's word index, and a mask of the words with a letter."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    lowercased = pc.utf8_lower(words)
    code_points = np.frombuffer(
        encode_utf8(lowercased, padding)[0].decode().encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(
        np.arange(len(words)), pc.utf8_length(lowercased).to_numpy() + len(padding)
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    # Digits and punctuation carry no language signal. Vowel signs in other scripts do, although they are not letters.
    is_informative = is_letter | (code_points >= 0x300)
    code_points = np.where(is_informative, code_points, np.uint32(ord(" ")))
    is_end = is_informative | np.roll(is_informative, 1)
    hashes = np.zeros(len(code_points), np.uint32)
    buckets = []
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, lag)) * np.uint32(
            0x9E3779B1
        )
        buckets.append((hashes[is_end] // (2**32 // _NUM_BUCKETS)).astype(np.intp))
    return (
        buckets,
        word_ids[is_end],
        np.bincount(word_ids[is_letter], minlength=len(words)) > 0,
    )


def _ngram_counts(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    buckets, word_ids, has_letter = _hash_ngrams(words.distinct)
    weights = (
        np.bincount(words.codes, minlength=len(words.distinct)) * has_letter
    ).astype(np.float64)[word_ids]
    return sum(np.bincount(bucket, weights, _NUM_BUCKETS) for bucket in buckets)


def _detect_language_batch(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> dict[str, np.ndarray | pa.Array]:
    words = Words.of(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    buckets, word_ids, has_letter = _hash_ngrams(words.distinct)
    word_counts = words.total(has_letter)
    primary = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    mixtures = np.zeros((len(texts), len(labels)))
    if model.languages and (doc_idx := np.flatnonzero(word_counts)).size:
        # Each character is predicted once per n-gram length, so average over the lengths instead of summing.
        ngram_log_probs = (
            sum(table[bucket] for bucket in buckets)
            for table in model.log_probabilities
        )
        log_probs = (
            np.array(
                [np.bincount(word_ids, lp, len(has_letter)) for lp in ngram_log_probs]
            )
            / _MAX_NGRAM_LENGTH
        )
        likelihoods = (
            np.exp(log_probs - log_probs.max(axis=0)) + _MIN_LIKELIHOOD
        ).astype(np.float32)
        likelihoods = likelihoods.take(words.codes[has_letter[words.codes]], axis=1)
        overall, selected = infer_mixtures(likelihoods, word_counts[doc_idx], penalty)
        trained = overall[:-1]
        primary[doc_idx], scores[doc_idx], mixtures[doc_idx] = (
            trained.argmax(axis=0),
            trained.max(axis=0),
            selected.T,
        )
    row_idx, lang_idx = np.nonzero(mixtures)
    offsets = counts_to_offsets(np.count_nonzero(mixtures, axis=1))
    mixture = pa.MapArray.from_arrays(
        offsets, labels.take(lang_idx), mixtures[row_idx, lang_idx]
    )
    return {"lang": labels.take(primary), "score": scores, "mixture": mixture}


def infer_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture proportions over all languages and over its selected subset.

    ``likelihoods`` has shape (languages, words), and ``counts`` gives the number of consecutive words in each document.
    Both results have shape (languages, documents).
    """
    overall, max_log_likelihood = _estimate_proportions(likelihoods, counts)
    ranked = np.argsort(-overall, axis=0, kind="stable")
    cost = penalty * np.log1p(counts)
    selected = np.zeros_like(overall)
    best_score = np.full(len(counts), -np.inf)
    is_active = np.ones(len(counts), bool)
    for size in range(1, len(overall) + 1):
        doc_idx = np.flatnonzero(is_active)
        word_idx = np.flatnonzero(np.repeat(is_active, counts))
        candidates = likelihoods[
            np.repeat(ranked[:size, doc_idx], counts[doc_idx], axis=1), word_idx
        ]
        proportions, log_likelihood = _estimate_proportions(candidates, counts[doc_idx])
        score = log_likelihood - size * cost[doc_idx]
        is_active[doc_idx] = is_better = score > best_score[doc_idx]
        improved = doc_idx[is_better]
        best_score[improved], selected[ranked[:size, improved], improved] = (
            score[is_better],
            proportions[:, is_better],
        )
        # No subset fits better than the full mixture, so most documents can stop after their first language.
        is_active &= max_log_likelihood - (size + 1) * cost > best_score
        if not is_active.any():
            break
    return overall, selected


def _estimate_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from uniform proportions and return each document's proportions and log-likelihood.

    Convergence is checked per document, so its result does not depend on the other documents in the block.
    """
    proportions = np.full((len(likelihoods), len(counts)), 1 / len(likelihoods))
    log_lik = np.zeros(len(counts))
    doc_idx = np.arange(len(counts))
    for _ in range(_EM_STEPS):
        offsets = counts_to_offsets(counts)[:-1]
        joint = likelihoods * np.repeat(
            proportions[:, doc_idx].astype(np.float32), counts, axis=1
        )
        marginal = joint.sum(axis=0)
        expected_counts = np.add.reduceat(
            joint / marginal, offsets, axis=1, dtype=np.float64
        )
        updated = expected_counts / expected_counts.sum(axis=0)
        is_unconverged = (
            np.abs(updated - proportions[:, doc_idx]).max(axis=0) > _EM_TOLERANCE
        )
        proportions[:, doc_idx], log_lik[doc_idx] = updated, np.add.reduceat(
            np.log(marginal), offsets, dtype=np.float64
        )
        if not is_unconverged.any():
            break
        if not is_unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(is_unconverged, counts), axis=1
            )
            doc_idx = doc_idx[is_unconverged]
            counts = counts[is_unconverged]
    return proportions, log_lik
