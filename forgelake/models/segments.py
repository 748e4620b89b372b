"""Cluster repositories by their distribution of event types."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from forgelake.functions.events import (
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    STAR,
    is_event,
)
from forgelake.sources.scratch import Scratch

SHARE_FEATURES = {
    "push_share": PUSH,
    "pull_request_share": PULL_REQUEST,
    "issue_share": ISSUE,
    "comment_share": ISSUE_COMMENT,
    "star_share": STAR,
    "fork_share": FORK,
}


def segment_repos(
    events: DataFrame,
    scratch: Scratch,
    num_segments: int = 5,
    min_events: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return the ``events`` count, six activity shares and k-means ``segment`` of each active repository.

    K-means can converge to a poor local optimum, so it is fitted to the shares ``num_runs`` times with different
    seeds, and the model with the lowest training cost is used.
    """
    shares = [
        (count_if(is_event(event_type)) / count("*")).alias(name)
        for name, event_type in SHARE_FEATURES.items()
    ]
    repos = scratch.save(
        events.where(isnotnull("repo.id"))
        .groupBy(col("repo.id").alias("repo_id"))
        .agg(count("*").alias("events"), *shares)
        .where(col("events") >= min_events)
    )
    if repos.isEmpty():
        return repos.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(repos)

    @inheritable_thread_target(events.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(
            features_df
        )

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(features_df).drop("features")
