"""Tests for language mixture detection. The synthetic languages aa, bb and cc use disjoint alphabets."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from forgelake.llm import plans
from forgelake.llm.languages import (
    MAX_LANGUAGES,
    detect_language,
    infer_mixtures,
    filter_by_language_score,
    train_language_model,
)
from forgelake.sources.dataset import load
from tests.compare import dataset_path
from tests.llm.corpora import corpus, edge_case_rows, random_text, count_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "stuvwxyz", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus(
            spark,
            [
                (0, random_text(0, 3000, alphabet), lang)
                for lang, alphabet in ALPHABETS.items()
            ],
        )
    )


def test_detects_language_of_held_out_documents(spark):
    data_dir = dataset_path("sf0.01")
    docs = load(spark, data_dir, "documents")
    predictions_df = (
        plans.language_mixtures(spark, data_dir).where("held_out").join(docs, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.97
    )


def test_recovers_mixture_proportions_and_ignores_isolated_foreign_words(spark, model):
    def mix_text(**word_counts: int) -> str:
        return " ".join(
            random_text(1, count, ALPHABETS[lang])
            for lang, count in word_counts.items()
        )

    docs = corpus(
        spark,
        enumerate(
            [
                mix_text(aa=100, bb=300),
                mix_text(aa=50, bb=30, cc=120),
                mix_text(aa=500, cc=1),
                "漢字 漢",
            ]
        ),
    )
    bilingual, trilingual, noisy, unknown = (
        prediction
        for (prediction,) in docs.orderBy("doc_id")
        .select(detect_language(model))
        .collect()
    )
    assert bilingual.lang == "bb" and bilingual.mixture == pytest.approx(
        {"aa": 0.25, "bb": 0.75}, abs=0.01
    )
    assert trilingual.lang == "cc" and trilingual.mixture == pytest.approx(
        {"aa": 0.25, "bb": 0.15, "cc": 0.6}, abs=0.01
    )
    assert noisy.mixture == {"aa": 1.0} and noisy.score > 0.99
    assert (
        unknown.lang in ALPHABETS
        and unknown.score < 0.1
        and unknown.mixture == {"und": 1.0}
    )


def test_expectation_maximization_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(0).random((2, 400), np.float32) ** np.array(
        [[2], [5]], np.float32
    )
    grid = np.linspace(0, 1, 501)
    grid_mle = grid[
        np.argmax(
            [np.log(p * likelihoods[0] + (1 - p) * likelihoods[1]).sum() for p in grid]
        )
    ]
    full_mixture, sparse_mixture = infer_mixtures(
        likelihoods, np.array([400]), penalty=1e6
    )
    assert full_mixture[0, 0] == pytest.approx(grid_mle, abs=0.01) and sparse_mixture[
        :, 0
    ].tolist() == [1, 0]


def test_handles_edge_case_rows(odd_docs):
    trained_model = train_language_model(odd_docs)
    assert trained_model.languages == ["aa", "bb"]
    predictions = odd_docs.select("text", detect_language(trained_model)).collect()
    assert len(predictions) == len(edge_case_rows())
    for text, (lang, score, mixture) in predictions:
        if any(map(str.isalpha, text or "")):
            assert (
                lang in trained_model.languages
                and 0 <= score <= 1
                and sum(mixture.values()) == pytest.approx(1)
            )
        else:
            assert (lang, score, mixture) == ("und", 0, {})
    assert count_rows(
        filter_by_language_score(odd_docs, trained_model, 0)
    ) == count_rows(odd_docs.where(col("text").rlike(r"\p{L}")))


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    docs = corpus(
        spark,
        enumerate(
            [
                random_text(1, 9),
                f"{random_text(1, 50)} {random_text(1, 50, ALPHABETS['bb'])}",
                "1 2 3",
                None,
            ]
        ),
    )
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        0
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(docs, train_language_model(docs)).collect()
    ] == [0, 1]


def test_handles_no_languages_and_rejects_too_many(spark, empty_corpus):
    unlabeled_df = corpus(spark, [(1, "words"), (2, "123", "aa")])
    assert unlabeled_df.select(
        detect_language(train_language_model(unlabeled_df))["lang"]
    ).distinct().collect() == [("und",)]
    assert plans.language_mixtures(spark, empty_corpus).collect() == []
    with pytest.raises(ValueError, match="distinct values"):
        train_language_model(
            corpus(spark, [(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
