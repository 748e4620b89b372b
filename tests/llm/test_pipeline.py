"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from forgelake.sources.dataset import load
from tests.compare import dataset_path
from tests.llm.corpora import split_words
from tests.llm.test_packing import reference_pieces, collect_validated_sequences
from tests.llm.test_substrings import brute_force_deduplicate


def run_stages(spark, docs, scratch) -> list[list]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.save(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def assert_stage_outputs(
    input_rows, language_filtered, doc_deduped, substring_deduped, mixed, packed
):
    assert Counter(doc_deduped) < Counter(language_filtered) <= Counter(input_rows)
    assert len({row.text for row in doc_deduped}) == len(doc_deduped)
    expected = [
        (row.doc_id, tuple(words))
        for row, words in zip(doc_deduped, brute_force_deduplicate(doc_deduped, 13))
        if words
    ]
    assert Counter(
        (row.doc_id, tuple(split_words(row.text))) for row in substring_deduped
    ) == Counter(expected)
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(chunk[:5] for chunk in packed) == Counter(reference_pieces(mixed))
    assert collect_validated_sequences(packed)


def test_stage_outputs_on_sample_corpus(spark, scratch):
    stage_outputs = run_stages(
        spark, load(spark, dataset_path("sf0.001"), "documents"), scratch
    )
    assert_stage_outputs(*stage_outputs)
    input_rows, language_filtered, _, substring_deduped, mixed, _ = stage_outputs
    assert len(language_filtered) >= 0.95 * len(input_rows)
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (substring_deduped, mixed)
    )
    assert 1.35 < words_after / words_before < 1.65


def test_handles_edge_case_rows_with_column_name_collisions(spark, scratch, odd_docs):
    stage_outputs = run_stages(spark, odd_docs, scratch)
    assert_stage_outputs(*stage_outputs)
    assert not {3, 4, 5, 13} & {row.doc_id for row in stage_outputs[1]}


def test_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
