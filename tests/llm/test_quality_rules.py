"""Tests for the quality rule cascade."""

import time

import numpy as np

from forgelake.llm import plans
from forgelake.llm.quality_rules import (
    RULES,
    QualityRule,
    apply_rules,
    evaluate_rule_cascade,
    order_rules,
    profile_rules,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import corpus, edge_case_rows, random_text


def test_metrics_and_verdicts_match_sql(spark, any_corpus):
    assert_matches_sql(
        plans.rule_verdicts(spark, any_corpus), any_corpus, plans.RULE_VERDICTS_SQL
    )


def test_computes_expected_text_metrics(spark):
    docs = corpus(spark, [(1, "a b c\n\n\na b c\na b c \n#é|\n \n "), (2, "x a b c")])
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = apply_rules(docs, reported=metric_names).select(*metric_names).collect()
    assert metrics == [(10, 12, 2, 4, 1, 9), (4, 4, 0, 1, 0, 0)]


def test_each_rule_rejects_violating_text_regardless_of_rule_order(spark):
    # Synthetic texts keyed by the only rule each one violates. The None entry passes every rule.
    texts_by_rule = {
        None: random_text(1, 50),
        "too_short": random_text(1, 49),
        "repeated_phrases": f"{random_text(1, 30)} " * 2,
        "repeated_lines": random_text(1, 90)
        + "".join(f"\nmenu\n{random_text(n, 1)}" for n in range(9)),
        "odd_word_length": random_text(1, 60).replace(" ", "abcdefgh "),
        "symbols": random_text(1, 60).replace(" ", "# "),
        "few_letters": f"{random_text(1, 40)} {random_text(1, 20, '0123456789')}",
        "shouting": random_text(1, 60).upper(),
        "bullet_list": "\n".join(f"- {random_text(n, 12)}" for n in range(6)),
        "teasers": "\n".join(f"{random_text(n, 12)}..." for n in range(6)),
    }
    docs = corpus(spark, enumerate(texts_by_rule.values()))
    for rules in (RULES, RULES[::-1]):
        verdicts = [
            verdict
            for (verdict,) in docs.select(evaluate_rule_cascade(rules)).collect()
        ]
        assert verdicts == [(name is None, name) for name in texts_by_rule]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.3
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 90

    rules = [
        QualityRule("idle", lambda m: m["n_words"] < 0),
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda m: m["n_words"] < 40),
    ]
    docs = corpus(spark, [(n, random_text(n, n)) for n in range(100)])
    assert [
        rule.name for rule in order_rules(rules, profile_rules(docs, rules, (), 50))
    ] == ["quick", "slow", "idle"]


def test_cascade_short_circuits_after_rejection(spark):
    def assert_prefiltered(metrics):
        assert (metrics["n_words"] >= 50).all()
        return np.zeros(len(metrics["n_words"]), bool)

    docs = corpus(spark, [(n, random_text(n, n)) for n in range(100)])
    assert (
        docs.where(
            evaluate_rule_cascade([RULES[0], QualityRule("picky", assert_prefiltered)])[
                "kept"
            ]
        ).count()
        == 50
    )


def test_handles_edge_case_rows(odd_docs):
    verdicts = apply_rules(odd_docs, reported=["n_words"]).collect()
    assert len(verdicts) == len(edge_case_rows())
    assert {tuple(row[1:]) for row in verdicts if row.doc_id in (3, 4, 5)} == {
        (0, False, "too_short")
    }
    assert [row.kept for row in verdicts if row.doc_id == 6] == [True, True]
