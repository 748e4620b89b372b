"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected: neighbours are reduced by partial aggregation, and joins let Spark split the skewed
partitions of high-degree nodes. Iterations are checkpointed to scratch space, so losing an executor costs at most one
iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    zeroifnull,
)

from forgelake.operators.joins import prepare_for_skew_join
from forgelake.sources.scratch import Scratch

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable via undirected ``edges`` (``a``, ``b``).

    The smallest node of each component is omitted. Uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and the number
    of iterations is roughly logarithmic even for long chains.
    """
    oriented_edges = edges.where(col("a") != col("b")).select(
        greatest("a", "b"), least("a", "b")
    )
    edges = scratch.save(oriented_edges.toDF("node", "other").distinct())
    while True:
        neighbours = edges.union(edges.select("other", "node"))
        neighbourhood_min = least(F.min("other"), "node").alias("lowest")
        node_stats = scratch.save(
            neighbours.groupBy("node").agg(
                neighbourhood_min, count("*").alias("degree")
            )
        )
        # Converged once every component is a star, i.e. every node with a smaller neighbour has degree 1.
        if node_stats.where(
            (col("lowest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.toDF("node", "component")
        min_neighbours = node_stats.select(col("node").alias("other"), "lowest")
        large_star_edges = edges.join(min_neighbours, "other").select(
            "node", col("lowest").alias("other")
        )
        edges = scratch.save(_small_star(large_star_edges.distinct()))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    edges_to_rewire = edges.join(prepare_for_skew_join(min_neighbours), "node").where(
        col("other") != col("lowest")
    )
    return (
        edges_to_rewire.select("other", "lowest")
        .union(min_neighbours)
        .toDF("node", "other")
        .distinct()
    )


def page_rank(
    edges: DataFrame, scratch: Scratch, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed ``edges`` (``src``, ``dst``).

    Runs exactly ``iterations`` steps from a uniform distribution. Edges are deduplicated, and dangling nodes (those
    without outgoing edges) distribute their score over all nodes.

    In each step, any mass not propagated along an edge is redistributed uniformly. The final score is therefore a
    weighted sum of the results of propagating one unit of mass per node for 0, 1, 2, ... steps. Propagation needs only
    one join and one aggregation per step, with no global sum in between, and the weights come from the per-step totals.
    """
    edges = scratch.save(edges.distinct())
    src_weights = edges.groupBy("src").agg((damping / count("*")).alias("weight"))
    weighted_edges = scratch.save(edges.join(prepare_for_skew_join(src_weights), "src"))
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    checkpoints = [
        scratch.save(nodes.select(lit(0).alias("step"), "node", lit(1.0).alias("mass")))
    ]
    for start_step in range(0, iterations, _CHECKPOINT_INTERVAL):
        step_dfs = [checkpoints[-1].where(col("step") == start_step)]
        for step in range(
            start_step + 1, min(start_step + _CHECKPOINT_INTERVAL, iterations) + 1
        ):
            src_mass = prepare_for_skew_join(
                step_dfs[-1].select(col("node").alias("src"), "mass")
            )
            dst_mass = (
                weighted_edges.join(src_mass, "src")
                .groupBy("dst")
                .agg(F.sum(col("mass") * col("weight")))
            )
            step_dfs.append(
                dst_mass.select(lit(step), "*").toDF("step", "node", "mass")
            )
        checkpoints.append(scratch.save(reduce(DataFrame.union, step_dfs[1:])))
    mass_df = reduce(DataFrame.union, checkpoints)

    step_totals = dict(mass_df.groupBy("step").sum("mass").collect())
    # teleport_masses[k] is the mass added uniformly to each node k steps before the end, so scores always sum to 1.
    teleport_masses: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * step_totals.get(hops, 0.0)
            for hops, mass in enumerate(teleport_masses, start=1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    return mass_df.groupBy("node").agg(
        F.sum(col("mass") * get(lit(teleport_masses), "step")).alias("score")
    )


def find_forest_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` and ``depth`` of each child node in ``edges`` (``node``, ``parent``, ``distance``).

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, so the number of
    iterations is logarithmic in the chain length. Nodes already resolved to their root are not rewritten.
    """
    pending = edges.select("node", "parent", "distance", lit(False).alias("done"))
    resolved_dfs = []
    while True:
        checkpoint = scratch.save(pending)
        unresolved = checkpoint.where(~col("done")).drop("done")
        ancestors = reduce(DataFrame.union, resolved_dfs, checkpoint)
        if unresolved.isEmpty():
            return ancestors.drop("done").toDF("node", "root", "depth")
        resolved_dfs.append(checkpoint.where("done"))
        pending = unresolved.join(
            ancestors.toDF("parent", "ancestor", "further", "done"), "parent", "left"
        ).select(
            "node",
            coalesce("ancestor", "parent").alias("parent"),
            (col("distance") + zeroifnull("further")).alias("distance"),
            coalesce("done", lit(True)).alias("done"),
        )
