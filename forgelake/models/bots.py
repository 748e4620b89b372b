"""Behavior-based bot scoring for accounts, trained on labels from the login-name heuristic."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    floor,
    hypot,
    isnotnull,
    log,
    pmod,
    radians,
    sin,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    weekday,
    xxhash64,
)

from forgelake.functions.events import (
    CREATE,
    FORK,
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    RELEASE,
    STAR,
    is_bot,
)
from forgelake.functions.times import event_time, utc_date
from forgelake.models.scoring import fit_and_score
from forgelake.sources.scratch import Scratch

_COMMON_TYPES = (PUSH, CREATE, PULL_REQUEST, ISSUE, ISSUE_COMMENT, STAR, FORK, RELEASE)
_FIT_PARAMS = {"regParam": 0.01, "maxIter": 25}


def score_accounts(
    events: DataFrame, scratch: Scratch, min_events: int = 5, num_folds: int = 4
) -> DataFrame:
    """Return ``actor_login``, ``events``, the heuristic ``is_bot`` label and a ``bot_score`` for each active account.

    Scores are out-of-fold predictions: accounts are split into ``num_folds`` folds, and each fold is scored by a model
    trained on the others to avoid label leakage. A high score with a false ``is_bot`` label suggests automation that
    the login-name heuristic misses.
    """
    accounts = build_account_features(events).where(col("events") >= min_events)
    assembler = VectorAssembler(
        inputCols=accounts.drop("actor_login", "events").columns, outputCol="features"
    )
    label_and_fold_cols = {
        "is_bot": is_bot(col("actor_login")),
        "fold": pmod(xxhash64("actor_login"), num_folds),
    }
    accounts = assembler.transform(
        scratch.save(accounts.withColumns(label_and_fold_cols))
    )

    @inheritable_thread_target(events.sparkSession)
    def score_fold(fold: int) -> DataFrame:
        held_out = col("fold") == fold
        return fit_and_score(
            accounts.where(~held_out),
            accounts.where(held_out),
            "is_bot",
            "bot_score",
            **_FIT_PARAMS,
        )

    with ThreadPoolExecutor(num_folds) as pool:
        scored = reduce(DataFrame.union, pool.map(score_fold, range(num_folds)))
    return scored.select("actor_login", "events", "is_bot", "bot_score")


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute the ``events`` count and numeric event-type, repository and timing features per ``actor_login``.

    Burstiness is measured from per-minute event counts instead of inter-arrival times. This avoids sorting within each
    account, so high-volume bots do not cause partition skew.
    """
    actor_events = events.where(isnotnull("actor.login")).withColumn(
        "actor_login", col("actor.login")
    )
    repo_counts = actor_events.groupBy("actor_login", "repo.id").agg(
        count("*").alias("events"),
        *[
            count_if(col("type") == event_type).alias(event_type)
            for event_type in _COMMON_TYPES
        ],
    )
    event_count = col("events")
    total_events = F.sum("events")
    activity_features = repo_counts.groupBy("actor_login").agg(
        total_events.alias("events"),
        log(total_events).alias("log_events"),
        log(count("*")).alias("log_repos"),
        (F.max(event_count) / total_events).alias("main_repo_share"),
        *[
            sqrt(F.sum(event_type) / total_events).alias(event_type)
            for event_type in _COMMON_TYPES
        ],
    )

    minute = col("minute")
    time_of_day_angle = radians(pmod(minute, 24 * 60) / 4)
    timing_exprs = {
        "burst_share": (event_count - 1) / event_count,
        "on_the_hour_share": (pmod(minute, 60) < 5).cast("int"),
        "weekend_share": (weekday(utc_date(timestamp_seconds(minute * 60))) >= 5).cast(
            "int"
        ),
        "clock_x": cos(time_of_day_angle),
        "clock_y": sin(time_of_day_angle),
    }
    timing_features = (
        actor_events.groupBy(
            "actor_login", floor(unix_seconds(event_time()) / 60).alias("minute")
        )
        .agg(count("*").alias("events"))
        .dropna()
        .groupBy("actor_login")
        .agg(
            *[
                (F.sum(expr * event_count) / total_events).alias(name)
                for name, expr in timing_exprs.items()
            ]
        )
        .withColumn("clock_focus", hypot("clock_x", "clock_y"))
    )
    return activity_features.join(timing_features, "actor_login", "left").fillna(0.0)
