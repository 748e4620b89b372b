"""Join decisions computed on a narrow projection back to the full rows of a corpus.

Ids may be null or duplicated, so the join key combines the id with a hash of the text. The caller's columns are nested
in a single ``row`` struct to avoid name collisions with an operator's columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from forgelake.operators.joins import materialize_lookup
from forgelake.sources.scratch import Scratch


def row_key(*extra_cols: str) -> Column:
    """Build a null-safe join ``key`` from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    digest = xxhash64(isnull("text"), "text", *extra_cols)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    ).alias("key")


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Nest the columns of ``docs`` in a ``row`` struct and left join ``decisions`` on ``key``.

    The decisions are materialized to measure their size. Texts are shuffled only if the decisions are too large to
    broadcast.
    """
    lookup = materialize_lookup(decisions, Scratch(docs.sparkSession))
    return docs.select(struct("*").alias("row"), key).join(lookup.side, "key", "left")
