"""Tests for content-defined chunking and containment scores."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from forgelake.llm.fingerprints import (
    _GEAR_TABLE,
    fingerprint_to_hex,
    chunks,
    containment,
    fingerprint,
)
from tests.llm.corpora import corpus, edge_case_rows, random_text


def reference_chunks(text: str, target_size: int = 32) -> list[bytes]:
    completed = []
    chunk = bytearray()
    rolling_hash = 0
    for byte in text.encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(_GEAR_TABLE[byte])) % 2**16
        divisor = 2 * target_size if len(chunk) <= target_size else target_size // 2
        if (
            len(chunk) >= max(16, target_size // 4)
            and rolling_hash < 2**16 // divisor
            or len(chunk) == 8 * target_size
        ):
            completed = [*completed, bytes(chunk)]
            chunk = bytearray()
            rolling_hash = 0
    return [*completed, bytes(chunk)] if chunk else completed


@pytest.mark.parametrize("wanted", [32, 128])
def test_chunks_match_reference_rolling_hash(wanted):
    texts = [text or "" for _, text, *_ in edge_case_rows()]
    assert list(chunks(pa.array(texts), wanted)) == [
        reference_chunks(text, wanted) for text in texts
    ]


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = random_text(1, 900)
    other = random_text(2, 900)
    pairs = [
        (text, text),
        (text, f"shifted {text}"),
        (text, f"{other} {text}"),
        (text, text[:2500]),
        (text, other),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, ("", None), (None, text), (text, "")], "a string, b string"
    )
    scores = [
        score
        for (score,) in pairs_df.select(
            containment(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    for score, (left, right) in zip(scores, pairs):
        left_chunks = set(reference_chunks(left))
        assert score == pytest.approx(
            sum(map(len, left_chunks & set(reference_chunks(right))))
            / sum(map(len, left_chunks))
        )
    assert scores == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.05)


def test_edge_case_fingerprints_match_iff_texts_match(odd_docs):
    fingerprints = odd_docs.select(
        coalesce("text", lit("")), fingerprint_to_hex(fingerprint())
    ).collect()
    assert len(fingerprints) == len(edge_case_rows()) and dict(fingerprints)[""] == ""
    assert (
        len(set(fingerprints))
        == len(dict(fingerprints))
        == len({hex_digest for _, hex_digest in fingerprints})
    )


def test_handles_empty_corpus_and_rejects_invalid_chunk_size(spark):
    assert corpus(spark, []).select(fingerprint()).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        fingerprint(chunk_bytes=50)
