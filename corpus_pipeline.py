"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet under ``spark.checkpoint.dir`` and
read back by the next stage, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, regardless of name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from forgelake.llm import languages, mixing, packing, plans, simhash, substrings
from forgelake.session import build_session
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language: text that is null, has no letters or heavily mixes languages.

    The model is trained on rows with a ``lang`` label and scores both labelled and unlabelled rows.
    """
    return languages.filter_by_language_score(
        docs, languages.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep one row per cluster, with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13+ words also found under a smaller id, drop emptied documents and recompute ``n_chars``."""
    deduplicated = substrings.deduplicate_substrings(docs, min_words=13)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, approximates its target."""
    return mixing.resample_documents(docs, plans.build_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk all rows, duplicates included; return each chunk's token ``ids`` and position in a 4,096-token sequence."""
    packed = packing.pack(
        plans.chunk_documents(docs), packing.estimate_chunk_count(docs)
    )
    return packed.withColumn("ids_crc32", crc32("ids")).drop("salt")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), arguments.data_dir)
    ).write.parquet(arguments.output_dir)
