"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row key digest count score label size target taken weight shard draw party copies fingerprint group stays spans "
    "start end length piece offset sequence_id ids salt kept n_words n_removed verdict counts col a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, unusual whitespace, duplicate rows and IDs."""
    passage = random_text(1, 60)
    return [
        (1, f"{random_text(2, 30)}\n{passage}\n{random_text(3, 5)}", "aa", "web"),
        (
            2,
            f"  {passage.replace(' ', chr(9))} \r\n{random_text(4, 20)}\x0b",
            "aa",
            "web",
        ),
        (3, None, "aa", "web"),
        (4, "", None, "books"),
        (5, " \t\n\x0c", "aa", None),
        (6, random_text(5, 80), None, None),
        (6, random_text(5, 80), None, None),
        (7, f"{passage} {random_text(6, 15)}", "aa", "Web"),
        (7, f"{random_text(7, 15)} {random_text(5, 80)}", "aa", "Web"),
        (None, f"{random_text(8, 4)} {passage}", "aa", "é"),
        (None, None, None, None),
        (-9, "Ünï cödé 漢字 😀 é \x00 \x1c\x85 ÀB <|endoftext|> it's", "bb", "é"),
        (2**62, random_text(9, 60_000, "stuvwxyz"), "bb", "books"),
        (10, "z" * 30_000, "bb", "books"),
        (11, "spam " * 400, "bb", ""),
        (12, "spam " * 14 + "eggs", "bb", ""),
        (13, "12 345 !!! ### $", "aa", "web"),
        (14, "one", "aa", "web"),
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def save_dataset(data_dir, rows: Iterable[tuple], labels: Iterable[tuple] = ()) -> str:
    """Write documents and (doc_id, quality) labels to ``data_dir`` as Parquet and return its path."""
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def count_rows(df: DataFrame) -> Counter:
    """Count occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))
