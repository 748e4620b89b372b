"""Greedy WordPiece token counting in linear time, without materializing tokens.

Longest-match-first tokenization normally backtracks. Here, each node in the vocabulary trie has a *failure link* that
records how many completed tokens to pop and where to resume matching (Song et al., "Fast WordPiece Tokenization",
2021), so each character is read exactly once.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from forgelake.llm.texts import Words, apply_text_kernel

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NO_MATCH = 0, 1, -1


class WordPieceAutomaton:
    """A trie with failure links over a WordPiece vocabulary, where continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure, self._popped = [_NO_MATCH] * len(self._edges), [0] * len(
            self._edges
        )
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], char
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in the greedy tokenization of ``word``, or 0 if it cannot be tokenized."""
        node, n_pieces = _WORD_START, 0
        for char in word:
            if (child := self._edges[node].get(char)) is None:
                child, n_popped = self._step(node, char)
                if child == _NO_MATCH:
                    return 0
                n_pieces += n_popped
            node = child
        while node not in (_INSIDE_WORD, _NO_MATCH):
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return n_pieces if node == _INSIDE_WORD else 0

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """Return the next node for ``char`` and the number of pieces popped, following failure links as needed."""
        n_popped = 0
        while node != _NO_MATCH and char not in self._edges[node]:
            node, n_popped = self._failure[node], n_popped + self._popped[node]
        return _NO_MATCH if node == _NO_MATCH else self._edges[node][char], n_popped


def load_word_piece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece model as a WordPiece vocabulary. Any single-character piece may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    word_pieces = {
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
        if piece.strip("▁")
    }
    return sorted(word_pieces | {piece for piece in pieces if len(piece) == 1})


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row of ``docs``, without a shuffle.

    A word that cannot be tokenized with ``vocabulary`` counts as one token in both ``n_tokens`` and ``n_unknown``.
    There is no limit on word length. Null and empty texts have zero counts, and rows are not deduplicated.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(WordPieceAutomaton(vocabulary))

    def count_block_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        n_pieces = np.fromiter(
            map(
                automaton.value.pieces_in, words.distinct.to_numpy(zero_copy_only=False)
            ),
            np.int64,
        )
        n_unknown = words.total(n_pieces == 0)
        return {
            "n_words": words.counts,
            "n_tokens": words.total(n_pieces) + n_unknown,
            "n_unknown": n_unknown,
        }

    counts = apply_text_kernel(
        count_block_tokens, "n_words long, n_tokens long, n_unknown long"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
