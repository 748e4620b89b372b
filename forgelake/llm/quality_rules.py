"""Heuristic quality rules, applied as a short-circuit cascade.

A text is kept if no rule rejects it, so rules can run in any order and each only evaluates the texts that passed the
earlier ones. Rules are ordered by rejections per second, profiled on a sample. The sample only affects performance,
never which texts are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.texts import (
    WORD_PATTERN,
    Words,
    blocks,
    apply_text_kernel,
    text_or_empty,
)
from forgelake.llm.workers import distribute_library


class Measures:
    """Lazily computed and cached :data:`METRICS` for a block of texts, accessed by name."""

    def __init__(self, words: Words, lines: Words, cache: dict[str, np.ndarray]):
        self.words = words
        self.lines = lines
        self._known = cache

    @classmethod
    def of(cls, texts: pa.Array) -> "Measures":
        """Split ``texts`` into words and newline-delimited lines, ignoring lines with no words."""
        lines = pc.split_pattern(texts, "\n")
        has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
        counts = np.bincount(
            pc.list_parent_indices(lines).filter(has_word).to_numpy(),
            minlength=len(texts),
        )
        return cls(
            Words.of(texts), Words.encode(lines.flatten().filter(has_word), counts), {}
        )

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self)
        return self._known[name]

    def where(self, mask: np.ndarray) -> "Measures":
        """Return the metrics for the texts selected by a boolean ``mask``."""
        cache = {name: values[mask] for name, values in self._known.items()}
        return Measures(self.words.where(mask), self.lines.where(mask), cache)


def _count_matches(items: Words, pattern: str) -> np.ndarray:
    return items.total(pc.match_substring_regex(items.distinct, pattern))


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    num_distinct = max(1, len(lines.distinct))
    return lines.counts - np.bincount(
        np.unique(lines.rows * num_distinct + lines.codes) // num_distinct,
        minlength=len(lines.counts),
    )


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigrams = (
        words.rows[starts] * vocab_size + words.codes[starts]
    ) * vocab_size + words.codes[starts + 1]
    _, bigrams, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    starts = starts[counts[bigrams] > 1]
    bigrams = bigrams[counts[bigrams] > 1]
    _, trigrams, counts = np.unique(
        bigrams * vocab_size + words.codes[starts + 2],
        return_inverse=True,
        return_counts=True,
    )
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[counts[trigrams] > 1, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))


METRICS: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda m: m.words.counts,
    "word_chars": lambda m: m.words.total(pc.utf8_length(m.words.distinct)),
    "n_symbols": lambda m: m.words.total(
        pc.count_substring_regex(m.words.distinct, "[#*$%&|<>]")
    ),
    "n_letter_words": lambda m: _count_matches(m.words, r"\p{L}"),
    "n_capital_words": lambda m: _count_matches(
        m.words, r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$"
    ),
    "n_repeat_words": lambda m: _count_repeated_trigram_words(m.words),
    "n_lines": lambda m: m.lines.counts,
    "n_dup_lines": lambda m: _count_duplicate_lines(m.lines),
    "n_bullet_lines": lambda m: _count_matches(m.lines, r"^\s*[-*•‣◦]\s"),
    "n_ellipsis_lines": lambda m: _count_matches(m.lines, r"(\.\.\.|…)\s*$"),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rule whose ``rejects`` predicate maps a block's :class:`Measures` to a mask of rejected texts."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    QualityRule(
        "odd_word_length",
        lambda m: (m["word_chars"] < 3 * m["n_words"])
        | (m["word_chars"] > 10 * m["n_words"]),
    ),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letter_words"] < 80 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_capital_words"] > 50 * m["n_words"]),
    QualityRule("bullet_list", lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"]),
    QualityRule("teasers", lambda m: 100 * m["n_ellipsis_lines"] > 30 * m["n_lines"]),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_size: int = 4096,
) -> DataFrame:
    """Evaluate ``rules`` on each full text; return ``doc_id``, the ``reported`` metrics, ``kept`` and ``rejected_by``.

    ``rejected_by`` is the first rule in the cascade that rejects the text. Rule order depends on timings, so it may
    vary between runs for a text that fails several rules; ``kept`` is deterministic. A null or empty text has 0 for
    every metric and is rejected as too short. Duplicate rows get the same result.
    """
    ordered_rules = order_rules(
        rules, profile_rules(docs, rules, reported, sample_size)
    )
    return docs.select(
        "doc_id", evaluate_rule_cascade(ordered_rules, reported).alias("verdict")
    ).select("doc_id", "verdict.*")


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    reported: Sequence[str],
    sample_size: int,
) -> DataFrame:
    """Return CPU ``seconds`` and ``rejected`` and ``seen`` counts per ``rule`` on about ``sample_size`` texts.

    The ``reported`` metrics are computed for all texts anyway, so they are excluded from the timings.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows] for batch in batches for rows in blocks(batch["text"])
        ):
            shared_metrics, timings = Measures.of(texts), []
            for rule in rules:
                metrics = Measures(
                    shared_metrics.words,
                    shared_metrics.lines,
                    {name: shared_metrics[name] for name in reported},
                )
                start_time = time.thread_time()
                num_rejected = np.count_nonzero(rule.rejects(metrics))
                seconds = time.thread_time() - start_time
                timings.append(
                    {
                        "rule": rule.name,
                        "seconds": seconds,
                        "rejected": num_rejected,
                        "seen": len(texts),
                    }
                )
            yield pa.RecordBatch.from_pylist(timings)

    distribute_library(docs.sparkSession)
    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    timings = sample.hint("rebalance").mapInArrow(
        profile_partition, "rule string, seconds double, rejected long, seen long"
    )
    return timings.groupBy("rule").agg(
        *[F.sum(name).alias(name) for name in ("seconds", "rejected", "seen")]
    )


def order_rules(rules: Sequence[QualityRule], profile: DataFrame) -> list[QualityRule]:
    """Sort ``rules`` by descending rejections per second. Rules with no rejections come last, cheapest first."""
    sort_keys = {
        row.rule: (-row.rejected / max(row.seconds, 1e-9), row.seconds)
        for row in profile.collect()
    }
    return sorted(rules, key=lambda rule: sort_keys.get(rule.name, (0.0, 0.0)))


def evaluate_rule_cascade(
    rules: Sequence[QualityRule],
    reported: Sequence[str] = (),
    text: Column | str = "text",
) -> Column:
    """Evaluate ``rules`` in order and return a struct of the ``reported`` metrics, ``kept`` and ``rejected_by``."""

    def evaluate_block(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        metrics, rejected_by, remaining = (
            Measures.of(texts),
            np.full(len(texts), None),
            np.arange(len(texts)),
        )
        reported_metrics = {name: metrics[name] for name in reported}
        for rule in rules:
            if remaining.size and (is_rejected := rule.rejects(metrics)).any():
                rejected_by[remaining[is_rejected]] = rule.name
                metrics, remaining = (
                    metrics.where(~is_rejected),
                    remaining[~is_rejected],
                )
        rule_names = pa.array(rejected_by, pa.string())
        return {
            **reported_metrics,
            "kept": rule_names.is_null(),
            "rejected_by": rule_names,
        }

    return apply_text_kernel(
        evaluate_block,
        "".join(f"{name} long, " for name in reported)
        + "kept boolean, rejected_by string",
        text,
    )
