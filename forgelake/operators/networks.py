"""Graph analytics on the event feed: contributor communities, influence ranking and push chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    row_number,
    split,
    struct,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    FORK,
    PULL_REQUEST,
    PUSH,
    STAR,
    is_event,
    is_human,
)
from forgelake.functions.times import event_time
from forgelake.operators.graphs import (
    connected_components,
    find_forest_roots,
    page_rank,
)
from forgelake.operators.joins import prepare_for_skew_join
from forgelake.operators.ranges import (
    RANGE_COLUMN,
    assign_range_partitions,
    add_previous_non_null,
)
from forgelake.sources.scratch import Scratch


def contributor_communities(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Group repositories into connected components linked by shared human contributors.

    Each ``repo_id`` gets a ``community_id`` (the smallest repository id in its component) and the component's size.
    """
    contributions = scratch.save(
        events.where(
            col("type").isin(PUSH, PULL_REQUEST)
            & is_human(col("actor.login"))
            & isnotnull("repo.id")
        )
        .select(col("actor.login").alias("login"), col("repo.id").alias("repo_id"))
        .distinct()
    )
    # Link each contributor's repositories to the one with the smallest id, to avoid generating all pairs.
    anchor_repos = scratch.save(
        contributions.groupBy("login").agg(F.min("repo_id").alias("home"))
    )
    edges = contributions.join(anchor_repos, "login").select(
        col("repo_id").alias("a"), col("home").alias("b")
    )
    components = connected_components(edges, scratch).toDF("repo_id", "component")

    developer_counts = anchor_repos.select(
        col("home").alias("repo_id"), lit(1).alias("developers")
    )
    repos = scratch.save(
        contributions.select("repo_id", lit(0).alias("developers"))
        .union(developer_counts)
        .groupBy("repo_id")
        .agg(F.sum("developers").alias("developers"))
        .join(components, "repo_id", "left")
        .select(
            "repo_id",
            "developers",
            coalesce("component", "repo_id").alias("community_id"),
        )
    )
    community_sizes = repos.groupBy("community_id").agg(
        count("*").alias("community_repos"),
        F.sum("developers").alias("community_developers"),
    )
    return repos.join(prepare_for_skew_join(community_sizes), "community_id").select(
        "repo_id", *community_sizes.columns
    )


def influence_rank(
    events: DataFrame, scratch: Scratch, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank ``score`` of each human actor and repository, identified by ``kind`` and ``name``.

    Edges point from actors to the repositories they star or fork, and from repositories to the actors who push to them.
    """
    actor = concat(lit("actor:"), "actor.login")
    repo = concat(lit("repo:"), "repo.name")
    is_edge = (
        col("type").isin(STAR, FORK, PUSH)
        & is_human(col("actor.login"))
        & (col("repo.name") != "")
    )
    edges = events.where(is_edge).select(
        when(is_event(PUSH), repo).otherwise(actor).alias("src"),
        when(is_event(PUSH), actor).otherwise(repo).alias("dst"),
    )
    node_parts = split("node", ":", 2)
    return page_rank(edges, scratch, iterations).select(
        node_parts[0].alias("kind"), node_parts[1].alias("name"), "score"
    )


def push_chains(
    events: DataFrame, scratch: Scratch, sequence: str = "row_seq"
) -> DataFrame:
    """Return the root of each push's chain (``root_seq``) and the push's ``depth`` from that root.

    A push's parent is the latest earlier push to the same branch whose head equals its ``before``, so a gap in the feed
    starts a new chain. The ``sequence`` column must be unique: it identifies pushes and breaks timestamp ties.
    """
    pushes = events.where(is_event(PUSH)).select(
        col(sequence).alias("node"),
        col("repo.id").alias("repo_id"),
        "payload.ref",
        "payload.head",
        "payload.before",
        event_time().alias("time"),
    )
    runs = _assign_linear_runs(
        _add_parent_pushes(
            pushes.dropna(subset=["repo_id", "ref", "head", "time"]), scratch
        ),
        scratch,
    )
    parents = runs.select(
        col("node").alias("parent"), col("run").alias("parent_run"), "offset"
    )
    run_edges = (
        runs.where(col("offset") == 0).select("node", "parent").join(parents, "parent")
    )
    run_edges = run_edges.select(
        "node", col("parent_run").alias("parent"), (col("offset") + 1).alias("distance")
    )
    return runs.join(
        find_forest_roots(run_edges, scratch).withColumnRenamed("node", "run"),
        "run",
        "left",
    ).select(
        col("node").alias(sequence),
        "repo_id",
        "ref",
        coalesce("root", "run").alias("root_seq"),
        (zeroifnull("depth") + col("offset")).alias("depth"),
    )


def _add_parent_pushes(pushes: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each push's ``parent`` by an as-of lookup of its ``before`` SHA, sorted ahead of its own ``head`` row."""
    lookup_row = struct(
        col("before").alias("sha"),
        lit(None).cast(pushes.schema["node"].dataType).alias("offer"),
    )
    head_row = struct(col("head").alias("sha"), col("node").alias("offer"))
    sha_rows = pushes.select(
        "node", "repo_id", "ref", "time", inline(array(lookup_row, head_row))
    )
    resolved = add_previous_non_null(
        sha_rows, ["repo_id", "ref", "sha"], ["time", "node", "offer"], "offer", scratch
    )
    return resolved.where(isnull("offer")).select(
        "node", "repo_id", "ref", "time", col("earlier").alias("parent")
    )


def _assign_linear_runs(pushes: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each push a ``run``, identified by the run's first push, and an ``offset`` within that run.

    Within a run, each push's parent is the previous push on the branch. This holds for nearly all pushes, so one pass
    leaves only the few edges between runs to traverse iteratively. Runs also end at range boundaries, which bounds
    their length.
    """
    branch_window = Window.partitionBy(RANGE_COLUMN, "repo_id", "ref").orderBy(
        "time", "node"
    )
    run_start = last(
        when(~col("continues"), struct("node", "place")), ignorenulls=True
    ).over(branch_window)
    return scratch.save(
        assign_range_partitions(pushes, "repo_id", "ref", "time", "node")
        .withColumn("place", row_number().over(branch_window).cast("long"))
        .withColumn(
            "continues",
            coalesce(col("parent") == lag("node").over(branch_window), lit(False)),
        )
        .withColumn("start", run_start)
        .withColumns(
            {"run": col("start.node"), "offset": col("place") - col("start.place")}
        )
        .select("node", "repo_id", "ref", "parent", "run", "offset")
    )
