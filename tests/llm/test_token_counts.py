"""Tests for WordPiece token counts."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from forgelake.llm import plans
from forgelake.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    load_word_piece_vocabulary,
)
from forgelake.sources.dataset import load
from tests.compare import dataset_path
from tests.llm.corpora import edge_case_rows, count_rows, split_words


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int:
    start, token_count, max_token_length = 0, 0, max(map(len, vocabulary), default=0)
    while start < len(word):
        prefix, ends = "##" if start else "", range(
            min(len(word), start + max_token_length), start, -1
        )
        start, token_count = (
            next((end for end in ends if prefix + word[start:end] in vocabulary), None),
            token_count + 1,
        )
        if start is None:
            return 0
    return token_count


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.from_regex("(##)?[abc]{1,5}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, word):
    for tokens in (vocabulary, vocabulary | {"a", "b", "##a", "##b", "##c"}):
        assert WordPieceAutomaton(tokens).pieces_in(word) == count_greedy_tokens(
            word, tokens
        )


def test_counts_match_word_piece_tokenizer(spark):
    vocabulary = [
        "[UNK]",
        *load_word_piece_vocabulary(plans.get_tokenizer_path("piece_bpe_32k.model")),
    ]
    model = WordPiece(
        {token: n for n, token in enumerate(vocabulary)}, max_input_chars_per_word=10**6
    )
    docs = load(spark, dataset_path("sf0.001"), "documents").collect()
    expected = {
        doc.doc_id: sum(len(model.tokenize(word)) for word in split_words(doc.text))
        for doc in docs
    }
    assert (
        dict(
            plans.word_piece_counts(spark, dataset_path("sf0.001"))
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )


def test_counts_tokens_in_edge_case_rows(odd_docs):
    vocabulary = {
        prefix + token
        for prefix in ("", "##")
        for token in [*"abcdefghstuvz", "ab", "abc", "zzz", "漢字"]
    }
    expected = Counter()
    for doc_id, text, *_ in edge_case_rows():
        token_counts = [
            count_greedy_tokens(word, vocabulary) for word in split_words(text)
        ]
        expected[
            doc_id,
            len(token_counts),
            sum(token_counts) + token_counts.count(0),
            token_counts.count(0),
        ] += 1
    assert count_rows(count_tokens(odd_docs, vocabulary)) == expected


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert plans.word_piece_counts(spark, empty_corpus).collect() == []
