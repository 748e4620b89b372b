"""Tests for k-nearest-neighbour (kNN) quality scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from forgelake.llm import plans
from forgelake.llm.quality_classifier import _embed, train_quality_model, quality_score
from forgelake.sources.dataset import load
from tests.compare import dataset_path
from tests.llm.corpora import corpus, edge_case_rows, random_text, save_dataset


def test_per_class_recall_on_held_out_documents(spark):
    data_dir = dataset_path("sf0.01")
    scored_df = (
        plans.quality_scores(spark, data_dir)
        .where("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    recalls = (
        scored_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_scores_match_brute_force_knn_on_capped_training_set(spark):
    texts = [random_text(n, 20 + n, "abc" if n % 2 else "abcdD!") for n in range(60)]
    docs = corpus(spark, enumerate(texts))
    model = train_quality_model(
        docs,
        docs.select("doc_id", (col("doc_id") % 3 > 0).cast("int").alias("label")),
        25,
        8,
    )
    assert model.vectors.shape == (25, 8)
    scores = dict(docs.select("doc_id", quality_score(model, neighbours=4)).collect())
    for doc_id, vector in enumerate(_embed(pa.array(texts), model.idf, model.basis)):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:4]
        expected = np.average(
            [label for _, label in nearest],
            weights=[similarity for similarity, _ in nearest],
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-4)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows, held_out_ids = [(n, random_text(n, 30)) for n in range(40)], None
    scores_by_run = []
    for _ in range(2):
        labels = [(n, int(n % 2 != (n in (held_out_ids or ())))) for n in range(40)]
        scored_rows = plans.quality_scores(
            spark, save_dataset(tmp_path_factory.mktemp("labelled"), rows, labels)
        ).collect()
        held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
        scores_by_run.append({row.doc_id: row.score for row in scored_rows})
    assert held_out_ids and scores_by_run[0] == pytest.approx(
        scores_by_run[1], abs=1e-5
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs, odd_corpus):
    labels_df = load(spark, odd_corpus, "labels").withColumnRenamed("quality", "label")
    model = train_quality_model(odd_docs, labels_df)
    assert sorted(model.labels) == [0, 0, 0.5, 0.5, 1, 1]
    scored_rows = odd_docs.select(
        "doc_id", quality_score(model, neighbours=1)
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [dict(scored_rows)[doc_id] for doc_id in (1, 3, 4, 5, 7, 11)] == [
        1,
        0,
        0,
        0,
        0.5,
        0,
    ]


def test_score_defaults_to_one_half_without_labels(spark, empty_corpus):
    docs = corpus(spark, [(1, "some words")])
    model = train_quality_model(
        docs, docs.select("doc_id", lit(None).cast("int").alias("label"))
    )
    assert docs.select(quality_score(model)).first()[0] == 0.5
    assert plans.quality_scores(spark, empty_corpus).collect() == []
