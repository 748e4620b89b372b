"""Tests for jobs that run sequentially in the same SparkSession."""

import json

from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from forgelake.jobs.ingest import IngestConfig
from forgelake.models.scoring import fit_and_score
from forgelake.sources.dataset import TABLE_SCHEMAS
from tests.builders import count_rows, event, make_df, stamp


def test_model_scoring_succeeds_after_ingest(spark):
    archive_row = {
        "line_seq": 1,
        "file_name": "2025-03-03-10.json.gz",
        "line": json.dumps(event("1")),
    }
    with IngestConfig().events_of(
        make_df(spark, [archive_row], TABLE_SCHEMAS["archive_lines"]), stamp(1)
    ) as (_, accepted_count):
        assert accepted_count == 1
    features = array_to_vector(array(col("id").cast("double"))).alias("features")
    train_df = spark.range(8, numPartitions=1).select(
        features, (col("id") >= 4).alias("is_large")
    )
    scored_df = fit_and_score(train_df, train_df, "is_large", "score", maxIter=5)
    assert count_rows(scored_df, (col("score") > 0.5) == col("is_large")) == {True: 8}
