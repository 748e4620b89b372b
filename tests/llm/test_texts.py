"""Tests for word splitting and text batching."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from forgelake.llm.texts import (
    Words,
    apply_text_kernel,
    slice_by_size,
    encode_utf8,
    word_count,
)
from tests.llm.corpora import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0é"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    encoded, _ = encode_utf8(words.distinct.take(words.codes), " ")
    assert encoded.decode() == "".join(
        f"{word} " for text in texts for word in split_words(text)
    )


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([4, 6, 1, 30, 5, 5]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_invalid_utf8_bytes_count_as_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff2062")).cast("string").alias("text")
    )
    kernel_word_count = apply_text_kernel(
        lambda texts: {"n": Words.of(texts).counts}, "n long"
    )["n"]
    assert tuple(invalid_utf8_df.select(kernel_word_count, word_count()).first()) == (
        2,
        2,
    )
