"""Recommend repositories from user interactions (stars and forks).

Users are grouped into a few taste clusters, each with its own repository ranking. The model is a mixture of
multinomials fitted by expectation maximisation (EM). Every step is linear in the number of interactions: unlike
co-occurrence counting it does not enumerate repository pairs, and unlike matrix factorisation it does not score every
user-repository pair. Cluster probabilities are blended with global popularity, using the weight that performs best on
a time-based holdout set. Recommendations are therefore only as personalised as the data supports, and fall back to
popularity when there is no signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_position,
    asc,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from forgelake.functions.events import FORK, STAR, is_human
from forgelake.functions.times import event_time
from forgelake.operators.joins import prepare_for_skew_join
from forgelake.operators.ranges import rank_within_groups
from forgelake.operators.ranking import top_n_per_group
from forgelake.sources.scratch import Scratch

# The popularity weight used during clustering, and the candidate weights for scoring recommendations.
GROUPING_WEIGHT = 0.6
POPULARITY_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
HOLDOUT_FRACTION = 0.2


def recommend(
    events: DataFrame,
    scratch: Scratch,
    limit: int = 10,
    num_clusters: int = 12,
    iterations: int = 5,
) -> DataFrame:
    """Return the top ``limit`` repository recommendations for each user with a star or fork.

    The result has ``actor_login``, ``place``, ``repo_id``, the latest ``repo_name`` and ``score``, the probability of
    the repository under the user's cluster. Repositories the user has already starred or forked are excluded.
    """
    interaction_events = events.where(
        col("type").isin(STAR, FORK)
        & is_human(col("actor.login"))
        & isnotnull("repo.id")
    )
    interaction_events = interaction_events.withColumns(
        {"actor_login": col("actor.login"), "repo_id": col("repo.id")}
    )
    interactions = scratch.save(
        interaction_events.groupBy("actor_login", "repo_id").agg(
            F.min(event_time()).alias("picked_at")
        )
    )
    cluster_cols = [f"taste_{i}" for i in range(num_clusters)]
    weight = tune_popularity_weight(interactions, cluster_cols, iterations, scratch)
    users, repo_probs = _fit_clusters(interactions, cluster_cols, iterations, scratch)
    scores = repo_probs.select(
        "repo_id",
        "taste",
        _blend_probabilities(col("overall"), col("own"), weight).alias("score"),
    )

    rankings = rank_within_groups(
        scores, "taste", desc("score"), asc("repo_id"), scratch=scratch
    )
    rankings = scratch.save(rankings.withColumnRenamed("place", "rank"))
    latest_name = F.max(
        when(isnotnull("repo.name"), struct(event_time(), "repo.name"))
    )["name"]
    repo_names = interaction_events.groupBy("repo_id").agg(
        latest_name.alias("repo_name")
    )
    return (
        _get_top_unseen_ranks(interactions, users, rankings, limit)
        .join(rankings, ["taste", "rank"])
        .join(prepare_for_skew_join(repo_names), "repo_id")
        .select("actor_login", "place", "repo_id", "repo_name", "score")
    )


def tune_popularity_weight(
    interactions: DataFrame, cluster_cols: list[str], iterations: int, scratch: Scratch
) -> float:
    """Return the popularity weight with the highest log-likelihood on the most recent 20% of ``interactions``.

    Clusters are fitted on the older interactions. Falls back to ``GROUPING_WEIGHT`` if no holdout interaction has both
    a user and a repository seen in training.
    """
    cutoff = interactions.agg(
        approx_percentile(unix_micros("picked_at"), 1 - HOLDOUT_FRACTION)
    ).first()[0]
    is_held_out = coalesce(unix_micros("picked_at") > lit(cutoff), lit(False))
    users, repo_probs = _fit_clusters(
        interactions.where(~is_held_out), cluster_cols, iterations, scratch
    )
    holdout_counts = (
        interactions.where(is_held_out)
        .join(users, "actor_login")
        .groupBy("taste", "repo_id")
        .count()
    )
    log_likelihoods = [
        F.sum(col("count") * log(_blend_probabilities(col("overall"), col("own"), w)))
        for w in POPULARITY_WEIGHTS
    ]
    log_likelihoods = (
        holdout_counts.join(repo_probs, ["taste", "repo_id"])
        .agg(*log_likelihoods)
        .first()
    )
    return (
        GROUPING_WEIGHT
        if log_likelihoods[0] is None
        else max(zip(log_likelihoods, POPULARITY_WEIGHTS))[1]
    )


def _fit_clusters(
    interactions: DataFrame, cluster_cols: list[str], iterations: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture model and return user cluster assignments and per-cluster repository probabilities.

    Assignments have each user's most likely cluster (``taste``) and interaction count (``picks``). Probabilities are
    given both globally (``overall``) and within the cluster (``own``).

    During fitting, each user has one membership weight column per cluster.
    """
    # Initialise clusters by MinHash, so users with repositories in common tend to start in the same cluster.
    initial_cluster = pmod(F.min(xxhash64("repo_id")), len(cluster_cols))
    memberships = [
        (initial_cluster == i).cast("double").alias(cluster)
        for i, cluster in enumerate(cluster_cols)
    ]
    users = scratch.save(
        interactions.groupBy("actor_login").agg(count("*").alias("picks"), *memberships)
    )
    for _ in range(iterations):
        users = scratch.save(_update_memberships(interactions, users, cluster_cols))

    support, totals = _compute_repo_support(interactions, users, cluster_cols)
    best_cluster = (
        array_position(array(*cluster_cols), greatest(*cluster_cols)) - 1
    ).cast("int")
    cluster_probs = array(
        *[
            _support_ratio(col(f"{cluster}_fans"), totals[cluster])
            for cluster in cluster_cols
        ]
    )
    global_prob = _support_ratio(col("fans"), totals["all"]).alias("overall")
    return (
        users.select("actor_login", "picks", best_cluster.alias("taste")),
        support.select(
            "repo_id", global_prob, posexplode(cluster_probs).alias("taste", "own")
        ),
    )


def _compute_repo_support(
    interactions: DataFrame, users: DataFrame, cluster_cols: list[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Return user counts per repository (``fans``), overall and weighted by cluster membership, and their totals."""
    support_aggs = [F.sum(cluster).alias(f"{cluster}_fans") for cluster in cluster_cols]
    total_aggs = [
        F.sum(col(cluster) * col("picks")).alias(cluster) for cluster in cluster_cols
    ]
    return (
        interactions.join(users, "actor_login")
        .groupBy("repo_id")
        .agg(count("*").alias("fans"), *support_aggs),
        users.agg(F.sum("picks").alias("all"), *total_aggs).first().asDict(),
    )


def _update_memberships(
    interactions: DataFrame, users: DataFrame, cluster_cols: list[str]
) -> DataFrame:
    """Run one EM iteration, setting each user's memberships in proportion to their likelihood under each cluster."""
    support, totals = _compute_repo_support(interactions, users, cluster_cols)
    # Leave out the user's own contribution, or a repository with no other users would lock them into their cluster.
    cluster_probs = {
        cluster: _support_ratio(col(f"{cluster}_fans") - col(cluster), totals[cluster])
        for cluster in cluster_cols
    }
    blended_probs = {
        cluster: _blend_probabilities(
            _support_ratio(col("fans"), totals["all"]),
            cluster_probs[cluster],
            GROUPING_WEIGHT,
        )
        for cluster in cluster_cols
    }
    return (
        interactions.join(users, "actor_login")
        .join(prepare_for_skew_join(support), "repo_id")
        .groupBy("actor_login")
        .agg(
            count("*").alias("picks"),
            *[
                F.sum(log(prob)).alias(cluster)
                for cluster, prob in blended_probs.items()
            ],
        )
        .withColumn("best", greatest(*cluster_cols))
        .withColumns(
            {cluster: exp(col(cluster) - col("best")) for cluster in cluster_cols}
        )
        .withColumn("sum", sum(map(col, cluster_cols)))
        .select(
            "actor_login",
            "picks",
            *[(col(cluster) / col("sum")).alias(cluster) for cluster in cluster_cols],
        )
    )


def _support_ratio(support: Column, total: float | None) -> Column:
    return greatest(support, lit(0.0)) / max(total or 0, 1)


def _blend_probabilities(
    global_prob: Column, cluster_prob: Column, weight: float
) -> Column:
    """Return the weighted average of a repository's global and within-cluster probabilities."""
    return weight * global_prob + (1 - weight) * cluster_prob


def _get_top_unseen_ranks(
    interactions: DataFrame, users: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` ranks in each user's cluster, skipping repositories the user has interacted with.

    Each such rank is at most ``limit`` positions after the start of the ranking or a seen rank, so only those
    candidates are generated. The result is exact, and the work for very active users is spread across many tasks.
    """
    seen_ranks = (
        interactions.join(users, "actor_login")
        .join(rankings, ["taste", "repo_id"])
        .where(col("rank") <= col("picks") + limit)
        .select("actor_login", "taste", "rank")
    )
    start_ranks = seen_ranks.unionByName(
        users.select("actor_login", "taste", lit(0).alias("rank"))
    )
    unseen_ranks = (
        start_ranks.withColumn("step", explode(sequence(lit(0), lit(limit))))
        .groupBy("actor_login", "taste", (col("rank") + col("step")).alias("rank"))
        .agg(F.min("step").alias("step"))
        .where(col("step") > 0)
    )
    return top_n_per_group(unseen_ranks, "actor_login", asc("rank"), limit=limit)
