"""Score text quality with k-nearest neighbours (k-NN) over latent semantic analysis (LSA) embeddings.

Each text is a TF-IDF vector of hashed features: words, word shapes (``Xx,`` or ``X!!``) and shape bigrams. A truncated
SVD fitted on the labelled texts reduces its dimensionality. The labelled vectors are broadcast, each block of texts is
compared against all of them, and the labels of the nearest neighbours are averaged, weighted by cosine similarity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from forgelake.llm.texts import (
    Words,
    blocks,
    hash_strings,
    apply_text_kernel,
    text_or_empty,
)
from forgelake.llm.workers import distribute_library
from forgelake.sources.scratch import Scratch

# Number of hash buckets for words, word shapes and shape bigrams.
_FEATURE_GROUP_SIZES = (2039, 509, 509)
_NUM_FEATURES = sum(_FEATURE_GROUP_SIZES)

_WORD_SHAPE_PATTERNS = (
    (r"\p{Lu}+", "X"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "x"),
    (r"\p{N}+", "9"),
)
_SUBSPACE_PASSES = 2
_TRAINING_TASKS = 12
_PRODUCTS_PER_BLOCK = 2 * 1024**2


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, the latent space ``basis``, and the unit ``vectors`` and ``labels`` of the training texts."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 16384, dimensions: int = 48
) -> QualityModel:
    """Train on ``labels`` (``doc_id`` and a 0/1 ``label``). Document frequencies are computed over all ``docs``.

    The training set is at most ``max_labelled`` distinct labelled texts, sampled by text hash. That limit and
    ``dimensions`` bound the data collected and broadcast. Null labels and labels with unknown or null ids are ignored.
    An id or text with several labels becomes one training example with their mean.
    """
    doc_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    text_labels = (
        texts.join(doc_labels.hint("rebalance"), "doc_id")
        .groupBy("digest")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = broadcast(text_labels.orderBy("digest").limit(max_labelled))

    doc_freqs = _sum_over_blocks(
        texts,
        lambda block: np.count_nonzero(_term_counts(block), axis=0),
        (_NUM_FEATURES,),
    )
    idf = np.log((2 + docs.count()) / (1 + doc_freqs)).astype(np.float32) + 1
    with Scratch(docs.sparkSession) as scratch:
        train_df = texts.drop("doc_id").join(sampled_labels, "digest").distinct()
        # Use few partitions: the training set is bounded, and each task emits a full matrix on every pass.
        train_df = scratch.save(train_df.repartition(_TRAINING_TASKS)).coalesce(
            _TRAINING_TASKS
        )
        basis = _compute_latent_basis(train_df, idf, dimensions)
        embedding = apply_text_kernel(
            lambda block: {"vector": list(_embed(block, idf, basis))},
            "vector array<float>",
        )
        collected = (
            train_df.select("digest", "label", embedding["vector"].alias("vector"))
            .toArrow()
            .sort_by("digest")
        )
    vectors = pc.list_flatten(collected["vector"]).to_numpy().reshape(-1, dimensions)
    return QualityModel(idf, basis, vectors, collected["label"].to_numpy())


def quality_score(
    model: QualityModel, text: Column | str = "text", neighbours: int = 7
) -> Column:
    """Score each full text from 0 to 1 as the similarity-weighted mean label of its nearest ``neighbours``.

    The search is exact and includes all ties for the k-th neighbour. Texts that are null or have no words score 0.
    Texts with no similar training example get the mean label, or 0.5 if the model has no labels.
    """
    model_broadcast = SparkSession.active().sparkContext.broadcast(model)
    return apply_text_kernel(
        lambda texts: {
            "score": _compute_knn_scores(model_broadcast.value, texts, neighbours)
        },
        "score double",
        text,
    )["score"]


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text."""
    words = Words.of(texts)
    shapes = words.distinct
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(words.distinct)[words.codes]
    shape_hashes = hash_strings(shapes)[words.codes]
    # Consecutive identical words all map to the same bigram, regardless of shape.
    bigram_hashes = np.where(
        word_hashes[1:] == word_hashes[:-1],
        np.uint64(0),
        shape_hashes[1:] * np.uint64(31) + shape_hashes[:-1],
    )
    same_text = words.rows[1:] == words.rows[:-1]
    feature_groups = zip(
        (words.rows, words.rows, words.rows[1:][same_text]),
        (word_hashes, shape_hashes, bigram_hashes[same_text]),
        _FEATURE_GROUP_SIZES,
    )
    counts = [
        np.bincount(
            rows * size + (terms % np.uint64(size)).astype(np.int64),
            minlength=len(texts) * size,
        )
        for rows, terms, size in feature_groups
    ]
    return np.hstack(
        [group.reshape(len(texts), -1) for group in counts], dtype=np.float32
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, L2-normalizing each feature group so the many word features do not dominate the shapes."""
    weighted = np.sqrt(_term_counts(texts)) * idf
    return np.hstack(
        [
            _l2_normalize(group)
            for group in np.split(
                weighted, np.cumsum(_FEATURE_GROUP_SIZES[:-1]), axis=1
            )
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _embed(texts: pa.Array, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return _l2_normalize(_tf_idf(texts, idf) @ basis)


def _compute_latent_basis(
    texts: DataFrame, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of the TF-IDF matrix by randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_FEATURES, dimensions + 16), np.float32
    )

    def multiply_by_gram_matrix(block: pa.Array) -> np.ndarray:
        matrix = _tf_idf(block, idf)
        return matrix.T @ (matrix @ basis)

    for _ in range(_SUBSPACE_PASSES):
        singular_vectors, singular_values, _ = np.linalg.svd(
            _sum_over_blocks(texts, multiply_by_gram_matrix, basis.shape),
            full_matrices=False,
        )
        # Zero out negligible components, which are only rounding noise when there are few texts.
        basis = (
            singular_vectors * (singular_values > 1e-5 * singular_values[0])
        ).astype(np.float32)
    return np.ascontiguousarray(basis[:, :dimensions])


def _sum_over_blocks(
    texts: DataFrame, block_fn: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-``shape`` output of ``block_fn`` element-wise over all blocks, per partition and then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for rows in blocks(batch["text"]):
                total += block_fn(batch["text"][rows])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    distribute_library(texts.sparkSession)
    partial_sums = texts.select("text").mapInArrow(
        sum_partition, "cell long, value double"
    )
    summed = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[summed["cell"].to_numpy()] = summed["value"].to_numpy()
    return total


def _compute_knn_scores(
    model: QualityModel, texts: pa.Array, neighbours: int
) -> np.ndarray:
    scores = np.full(len(texts), model.labels.mean() if len(model.labels) else 0.5)
    if len(model.labels):
        vectors = _embed(texts, model.idf, model.basis)
        batch_size = max(1, _PRODUCTS_PER_BLOCK // len(model.labels))
        kth = -min(neighbours, len(model.labels))
        for start in range(0, len(texts), batch_size):
            similarities = vectors[start : start + batch_size] @ model.vectors.T
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None], 1e-6
            )
            rows, neighbour_indices = np.nonzero(similarities >= thresholds)
            weights = similarities[rows, neighbour_indices].astype(np.float64)
            total_weight, positive_weight = (
                np.bincount(rows, w, len(similarities))
                for w in (weights, weights * model.labels[neighbour_indices])
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
    return np.where(
        pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0, scores, 0.0
    )
