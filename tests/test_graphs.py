"""Tests for graph algorithms and range-partitioned windows against pure Python reference implementations."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from forgelake.operators import graphs, networks, ranges
from forgelake.schema import LONG, event_schema_with_leading, record
from tests.builders import at, count_rows, make_df


def make_long_df(spark, rows, *columns: str):
    return make_df(
        spark,
        [dict(zip(columns, row)) for row in rows],
        record(**dict.fromkeys(columns, LONG)),
    )


def test_connected_components_handles_long_chain_hub_and_small_components(
    spark, scratch, no_broadcast
):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(150), 150)))
    hub = [(399, leaf) for leaf in range(200, 399)]
    edges = (
        chain
        + hub
        + [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)]
        + [(600, 600)]
        + hub
    )
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )

    result_df = graphs.connected_components(
        make_long_df(spark, edges, "a", "b"), scratch
    )
    assert count_rows(result_df) == {
        (node, min(members)): 1
        for node, members in components.items()
        if node != min(members)
    }


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, scratch, no_broadcast, iterations):
    rng = random.Random(1)
    edges = [(rng.randrange(12), rng.choice([0, rng.randrange(20)])) for _ in range(60)]
    adjacency = {
        node: {dst for src, dst in edges if src == node}
        for edge in edges
        for node in edge
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(adjacency, 0.15 / len(adjacency))
        for node, score in previous_scores.items():
            for target in adjacency[node] or adjacency:
                scores[target] += 0.85 * score / len(adjacency[node] or adjacency)

    result_df = graphs.page_rank(
        make_long_df(spark, edges, "src", "dst"), scratch, iterations
    )
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-9)


def test_finds_roots_and_depths_in_deep_forest(spark, scratch, no_broadcast):
    rng, edges, expected = random.Random(2), [], {}
    for node in set(range(300)) - {0, 200, 290}:
        parent = max(0, node - rng.choice([1, 1, 1, 3]))
        distance = rng.randint(1, 3)
        root, depth = expected.get(parent, (parent, 0))
        edges.append((node, parent, distance))
        expected[node] = root, depth + distance

    result_df = graphs.find_forest_roots(
        make_long_df(spark, edges, "node", "parent", "distance"), scratch
    )
    assert count_rows(result_df) == {
        (node, *root_and_depth): 1 for node, root_and_depth in expected.items()
    }


def test_push_chains_handle_partition_boundaries_rewinds_and_gaps(spark, scratch):
    def make_push(seq: int, before_seq: int) -> dict:
        payload = {"ref": "main", "before": f"sha{before_seq}", "head": f"sha{seq}"}
        return {
            "row_seq": seq,
            "type": "PushEvent",
            "created_at": at(10),
            "repo": {"id": 1},
            "payload": payload,
        }

    pushes = [make_push(seq, seq - 1) for seq in range(1000)] + [
        make_push(1000, 500),
        make_push(1001, 5000),
        make_push(1002, 1001),
    ]
    chains_df = networks.push_chains(
        make_df(spark, pushes, event_schema_with_leading(row_seq=LONG)), scratch
    )
    expected = [(seq, 0, seq) for seq in range(1000)] + [
        (1000, 0, 501),
        (1001, 1001, 0),
        (1002, 1001, 1),
    ]
    assert (
        sorted(count_rows(chains_df, "row_seq", "root_seq", "depth").elements())
        == expected
    )


def test_previous_non_null_propagates_across_range_partitions(spark, scratch):
    keys = [0] * 10 + [1] * 180 + [2] * 10
    rows = [
        (key, seq, seq if seq in (3, 20, 170, 195) else None)
        for seq, key in enumerate(keys)
    ]
    expected, last_non_null = {}, {}
    for key, seq, value in rows:
        expected[seq] = last_non_null.get(key)
        last_non_null[key] = expected[seq] if value is None else value

    result_df = ranges.add_previous_non_null(
        make_long_df(spark, rows, "key", "seq", "value"),
        ["key"],
        ["seq"],
        "value",
        scratch,
    )
    assert dict(result_df.select("seq", "earlier").collect()) == expected


def test_ranks_are_consecutive_across_range_partitions(spark, scratch):
    rows = [
        (group, size - rank + 1, rank)
        for group, size in enumerate([5, 150, 20])
        for rank in range(1, size + 1)
    ]
    scores_df = make_long_df(spark, rows, "group", "score", "expected")
    ranked_df = ranges.rank_within_groups(
        scores_df, "group", desc("score"), scratch=scratch
    )
    assert count_rows(ranked_df, col("place") == col("expected")) == {True: len(rows)}
