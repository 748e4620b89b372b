"""Tests for apportionment-based source mixing."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from forgelake.llm import mixing, plans
from forgelake.llm.mixing import (
    apportion,
    mix_sources,
    resample_documents,
    weights_by_source,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    count_rows,
    split_words,
)


def test_apportion_matches_sequential_sainte_lague_allocation(spark):
    rng, rows, expected = random.Random(0), [], {}
    for election in range(80):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(1000)])
            for _ in range(rng.randint(1, 9))
        ]
        total_seats, seats = rng.randrange(60), Counter()
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        rows += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected |= {(election, party): seats[party] for party in range(len(votes))}
    parties_df = spark.createDataFrame(
        rows, "election int, party int, votes long, house long"
    )
    allocations = apportion(parties_df, "votes", "party", within=["election"]).collect()
    assert {(row.election, row.party): row.seats for row in allocations} == expected


def test_targets_match_sql_and_are_met(spark, any_corpus, scratch):
    mixed_df = plans.source_mix(spark, any_corpus)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    mixed_df = scratch.save(mixed_df)
    assert_matches_sql(
        mixed_df.drop("taken", "source"), any_corpus, plans.SOURCE_TARGETS_SQL
    )
    assert mixed_df.where("NOT taken BETWEEN 0 AND 2 * size").isEmpty()
    for _, target, sampled_words in (
        mixed_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, abs=16, rel=0.001)


def test_skewed_source_is_sharded_and_mixed_deterministically(spark, either_join):
    rows = [
        (n, random_text(n, 5 + n % 40), None, "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    docs = corpus(spark, rows)
    weight = weights_by_source({"hot": 1, "s0": 5, "s1": 0.25})
    mixed_rows = mix_sources(
        docs, weight, budget=0.6, max_epochs=3, shard_docs=50
    ).collect()
    sampled_words = Counter()
    source_sizes = {row.source: row.source_size for row in mixed_rows}
    for row in mixed_rows:
        sampled_words[row.source] += row.taken
    remaining_budget = 0.6 * sum(source_sizes.values()) - 3 * source_sizes["s0"]
    expected = {
        "s0": 3 * source_sizes["s0"],
        "hot": 0.8 * remaining_budget,
        "s1": 0.2 * remaining_budget,
        "s2": 0,
        "s3": 0,
    }
    assert dict(sampled_words) == pytest.approx(expected, abs=24)
    assert sum(row.taken % row.size > 0 for row in mixed_rows) <= 2 * 16
    assert Counter(mixed_rows) == Counter(
        mix_sources(docs.repartition(5), weight, 0.6, 3, shard_docs=50).collect()
    )


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_PER_STEP", 64)
    mixed_df = mix_sources(
        corpus(spark, [(1, random_text(1, 37), None, "web")] * 500),
        lit(1.0),
        0.5,
        shard_docs=50,
    )
    sampled_words = [row.taken for row in mixed_df.collect()]
    assert len(sampled_words) == 500 and sum(sampled_words) == pytest.approx(
        250 * 37, abs=8
    )
    # At most two documents per shard are partially sampled.
    assert 10 < sum(0 < count < 37 for count in sampled_words) <= 20


def test_different_seeds_select_different_documents(spark):
    docs = corpus(spark, [(n, random_text(n, 20), None, "web") for n in range(100)])
    first, second = (
        count_rows(
            mix_sources(docs, lit(1.0), 0.5, seed=seed).select("doc_id", "taken")
        )
        for seed in (1, 2)
    )
    assert first != second


def test_resampling_repeats_edge_case_rows_unchanged(odd_docs):
    before = count_rows(odd_docs)
    after = count_rows(
        resample_documents(odd_docs, mix_sources(odd_docs, lit(1.0), 9, block_words=1))
    )
    assert sum(before.values()) == len(edge_case_rows())
    assert after == {
        row: 2 * count for row, count in before.items() if split_words(row[1])
    }


def test_handles_corpus_without_words(spark):
    mixed_df = plans.build_source_mix(
        corpus(spark, [(1, None, None, "a"), (2, " ", None, None)])
    )
    assert count_rows(mixed_df.select("size", "source_size", "target", "taken")) == {
        (0, 0, 0.0, 0): 2
    }
