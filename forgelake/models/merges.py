"""Predict whether a pull request will be merged, using features available when it is opened."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from forgelake.functions.events import PUSH, is_bot, is_event
from forgelake.functions.times import event_time, timestamp_literal
from forgelake.models.scoring import fit_and_score
from forgelake.operators.joins import prepare_for_skew_join
from forgelake.operators.lifecycles import get_pull_request_transitions, action_time
from forgelake.sources.scratch import Scratch

_FEATURES = [
    "branch_kind",
    "target_branch",
    "by_bot",
    "by_owner",
    "in_org",
    "by_contributor",
]
_HASH_BUCKETS = 2**14
_FIT_PARAMS = {"regParam": 0.002, "standardization": False, "maxIter": 30}


def score_pull_requests(
    events: DataFrame, cutoff: datetime, scratch: Scratch
) -> DataFrame:
    """Return the ``merge_score`` and actual ``merged`` label of each pull request opened at or after ``cutoff``.

    The model is trained on pull requests merged or closed before the cutoff, labeled with their outcome as of the
    cutoff. ``merged`` is null for pull requests that have not been merged or closed.
    """
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    pull_requests = hasher.transform(scratch.save(build_pull_request_features(events)))
    is_before_cutoff = col("opened_at") < timestamp_literal(cutoff)
    label_at_cutoff = _merge_label(
        col("merged_at") < timestamp_literal(cutoff),
        col("closed_at") < timestamp_literal(cutoff),
    )
    train_df = (
        pull_requests.where(is_before_cutoff)
        .withColumn("merged", label_at_cutoff)
        .dropna(subset="merged")
    )
    scored_df = fit_and_score(
        train_df,
        pull_requests.where(~is_before_cutoff),
        "merged",
        "merge_score",
        **_FIT_PARAMS
    )
    current_label = _merge_label(isnotnull("merged_at"), isnotnull("closed_at"))
    return scored_df.select(
        "pull_request_id", "opened_at", current_label.alias("merged"), "merge_score"
    )


def build_pull_request_features(events: DataFrame) -> DataFrame:
    """Return the first open, merge and close times of each opened pull request, with features as of its open time."""
    author = col("actor.login")
    open_features = struct(
        col("event_time").alias("opened_at"),
        author.alias("author"),
        col("repo.id").alias("repo_id"),
        lower(regexp_extract("payload.pull_request.head.ref", r"\A\p{L}*", 0)).alias(
            "branch_kind"
        ),
        col("payload.pull_request.base.ref").alias("target_branch"),
        is_bot(author).alias("by_bot"),
        (substring_index("repo.name", "/", 1) == author).alias("by_owner"),
        isnotnull("org.id").alias("in_org"),
    )
    pull_requests = (
        get_pull_request_transitions(events)
        .groupBy("pull_request_id")
        .agg(
            F.min(when(col("action") == "opened", open_features)).alias("opening"),
            F.min(action_time("merged")).alias("merged_at"),
            F.min(action_time("closed")).alias("closed_at"),
        )
    )
    first_pushes = (
        events.where(is_event(PUSH))
        .groupBy(author.alias("author"), col("repo.id").alias("repo_id"))
        .agg(F.min(event_time()).alias("first_push"))
    )
    return (
        pull_requests.dropna(subset="opening")
        .select("pull_request_id", "merged_at", "closed_at", "opening.*")
        .join(prepare_for_skew_join(first_pushes), ["author", "repo_id"], "left")
        .withColumn(
            "by_contributor", coalesce(col("first_push") < col("opened_at"), lit(False))
        )
        .select("pull_request_id", "opened_at", "merged_at", "closed_at", *_FEATURES)
    )


def _merge_label(is_merged: Column, is_closed: Column) -> Column:
    return when(is_merged, True).when(is_closed, False)
