"""Tests for model accuracy on held-out data and behaviour on edge-case input."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    xxhash64,
)

from forgelake.functions.events import FORK, PULL_REQUEST, STAR, is_event, is_human
from forgelake.functions.times import event_time, timestamp_literal
from forgelake.models.forecast import forecast_hourly_volume
from forgelake.models.merges import score_pull_requests
from forgelake.models.segments import SHARE_FEATURES
from forgelake.models.tastes import tune_popularity_weight, recommend
from forgelake.plans import models, sql
from forgelake.plans.models import TRAINING_CUTOFF
from forgelake.sources.dataset import load
from tests.builders import count_rows
from tests.compare import assert_matches_sql, dataset_path, sql_rows

# Model name -> (plan, prediction column, reference SQL for the remaining columns).
MODELS = {
    "bots": (models.bot_behaviour_model, "bot_score", models.ACTIVE_ACCOUNTS_SQL),
    "merges": (
        models.pull_request_merge_model,
        "merge_score",
        models.LATE_PULL_REQUESTS_SQL,
    ),
    "forecast": (
        models.hourly_volume_forecast,
        "forecast_events",
        models.ACTUAL_HOURLY_VOLUME_SQL,
    ),
    "segments": (models.repo_activity_clusters, "segment", models.ACTIVITY_SHARES_SQL),
}


@pytest.fixture(scope="module")
def sample() -> str:
    return dataset_path("sf0.1")


@pytest.fixture
def events(spark, sample):
    return load(spark, sample, "stored_events")


def run_and_validate_model(spark, scratch, data_dir: str, model_name: str):
    """Run a model, check its non-prediction columns against the reference SQL and return the result."""
    plan, prediction_col, reference_sql = MODELS[model_name]
    result_df = scratch.save(plan(spark, data_dir))
    assert_matches_sql(result_df.drop(prediction_col), data_dir, reference_sql)
    assert all(0 <= value < np.inf for value in count_rows(result_df, prediction_col))
    return result_df


def area_under_curve(scored_df, label_col: str, score_col: str) -> float:
    rows = scored_df.select(label_col, score_col).collect()
    positives, negatives = (
        np.array([row[1] for row in rows if row[0] is label]) for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def is_before_training_cutoff():
    return event_time() < timestamp_literal(TRAINING_CUTOFF)


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_case_and_empty_input(
    spark, scratch, odd_data, tmp_path, model
):
    load(spark, odd_data, "stored_events").limit(0).write.parquet(
        str(tmp_path / "stored_events.parquet")
    )
    for data_dir in (odd_data, str(tmp_path)):
        run_and_validate_model(spark, scratch, data_dir, model)


def test_bot_classifier_meets_auc_threshold(spark, scratch, sample):
    assert (
        area_under_curve(
            run_and_validate_model(spark, scratch, sample, "bots"),
            "is_bot",
            "bot_score",
        )
        >= 0.85
    )


def test_merge_model_meets_auc_threshold_without_data_leakage(
    spark, scratch, sample, events
):
    scored_df = run_and_validate_model(spark, scratch, sample, "merges")
    assert area_under_curve(scored_df, "merged", "merge_score") >= 0.65

    censored_df = events.where(
        is_before_training_cutoff() | ~is_event(PULL_REQUEST, "merged", "closed")
    )
    rescored_df = score_pull_requests(censored_df, TRAINING_CUTOFF, scratch)
    scores, censored_scores = (
        dict(df.select("pull_request_id", "merge_score").collect())
        for df in (scored_df, rescored_df)
    )
    assert censored_scores == pytest.approx(scores, abs=1e-6)


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, scratch, sample, events
):
    forecast_df = run_and_validate_model(spark, scratch, sample, "forecast")
    hourly_df = (
        forecast_df.groupBy("hour_start")
        .sum("actual_events", "forecast_events")
        .drop("hour_start")
    )
    actual, predicted = np.array(hourly_df.collect()).T
    training_filter = f"type IS NOT NULL AND {sql.HOUR_START} BETWEEN '2025-03-03 00:00' AND '2025-03-16 23:00'"
    [(mean,)] = sql_rows(
        sample, f"SELECT count(*) / 336 FROM stored_events WHERE {training_filter}"
    )
    assert np.abs(actual - predicted).mean() <= 0.75 * np.abs(actual - mean).mean()

    train_only_forecast_df = forecast_hourly_volume(
        events.where(is_before_training_cutoff()), TRAINING_CUTOFF, scratch
    )
    assert train_only_forecast_df.agg(F.sum("forecast_events")).first()[
        0
    ] == pytest.approx(predicted.sum())


def test_segments_explain_most_repo_activity_variance(spark, scratch, sample):
    rows = np.array(
        run_and_validate_model(spark, scratch, sample, "segments")
        .select("segment", *SHARE_FEATURES)
        .collect()
    )
    labels, shares = rows[:, 0], rows[:, 1:]

    def sum_of_squares(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(labels) == set(range(5))
    assert sum(
        sum_of_squares(shares[labels == label]) for label in range(5)
    ) <= 0.4 * sum_of_squares(shares)


def test_recommends_up_to_ten_unseen_repos_per_user_ordered_by_score(spark, odd_data):
    events_df = load(spark, odd_data, "stored_events")
    interactions_df = events_df.where(
        col("type").isin(STAR, FORK)
        & is_human(col("actor.login"))
        & isnotnull("repo.id")
    )
    interactions = set(count_rows(interactions_df, "actor.login", "repo.id"))
    recommendations = defaultdict(list)
    for row in models.recommend_repos(spark, odd_data).orderBy("place").collect():
        recommendations[row.actor_login].append(row)

    repos = {repo for _, repo in interactions}
    for login, seen_count in Counter(login for login, _ in interactions).items():
        rows = recommendations.pop(login)
        assert [row.place for row in rows] == list(
            range(1, min(10, len(repos) - seen_count) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert not interactions & {(login, row.repo_id) for row in rows}
    assert not recommendations


def test_recommendation_recall_beats_popularity_on_held_out_stars(spark, scratch):
    # Synthetic data: four user groups, where each user stars 7 of their group's 15 repositories.
    user = floor(col("id") / 7)
    star_index = col("id") % 7
    repo = (user % 4) * 15 + pmod(
        xxhash64(user) % 15 + star_index * lit([1, 2, 4, 7, 8])[user % 5], 15
    )
    stars_df = spark.range(400 * 7).select(
        lit(STAR).alias("type"),
        lit("2025-03-03T10:00:00Z").alias("created_at"),
        struct(user.cast("string").alias("login")).alias("actor"),
        struct(repo.alias("id"), repo.cast("string").alias("name")).alias("repo"),
        (star_index == 0).alias("is_held_out"),
    )
    held_out = set(count_rows(stars_df.where("is_held_out"), "actor.login", "repo.id"))
    recommendations = set(
        count_rows(
            recommend(stars_df.where("NOT is_held_out"), scratch),
            "actor_login",
            "repo_id",
        )
    )
    # All 60 repositories are about equally popular, so a top-10 popularity baseline would have about 20% recall.
    assert len(held_out & recommendations) >= 0.7 * len(held_out)


def test_recommendations_match_popularity_recall_and_coverage_on_temporal_split(
    spark, scratch
):
    events_df = load(spark, dataset_path("sf0.1"), "stored_events")
    interactions_df = events_df.where(
        col("type").isin(STAR, FORK)
        & is_human(col("actor.login"))
        & isnotnull("repo.id")
    )
    train_df = interactions_df.where("created_at < '2025-03-19'")
    test_df = interactions_df.where("created_at >= '2025-03-19'")
    train_pairs = set(count_rows(train_df, "actor.login", "repo.id"))
    held_out = set(count_rows(test_df, "actor.login", "repo.id")) - train_pairs
    repos_by_popularity = [
        repo
        for repo, _ in Counter(sorted(repo for _, repo in train_pairs)).most_common()
    ]
    baseline = {
        (login, repo)
        for login in {login for login, _ in train_pairs}
        for repo in [
            repo for repo in repos_by_popularity if (login, repo) not in train_pairs
        ][:10]
    }
    recommendations = set(
        count_rows(recommend(train_df, scratch), "actor_login", "repo_id")
    )
    assert len(recommendations & held_out) >= 0.95 * len(baseline & held_out)
    assert len({repo for _, repo in recommendations}) >= len(
        {repo for _, repo in baseline}
    )


def test_popularity_weight_is_low_only_when_preferences_are_predictive(spark, scratch):
    # Synthetic data: eight interactions per user, drawn from one of two repository groups or uniformly from all.
    user = floor(col("id") / 8)
    interaction_index = col("id") % 8
    row_hash = xxhash64("id")
    weights = []
    for repo in (user % 2 * 10 + pmod(row_hash, lit(10)), pmod(row_hash, lit(200))):
        interactions_df = spark.range(2400).select(
            user, repo, timestamp_seconds(interaction_index)
        )
        weights.append(
            tune_popularity_weight(
                interactions_df.toDF("actor_login", "repo_id", "picked_at"),
                list("abcde"),
                2,
                scratch,
            )
        )
    assert weights[0] <= 0.3 and weights[1] >= 0.7
