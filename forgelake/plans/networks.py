"""Plans for graph analysis of users, repositories and pushes."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators import networks
from forgelake.plans import sql
from forgelake.sources.dataset import load
from forgelake.sources.scratch import Scratch


def contributor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into connected components linked by shared human contributors."""
    return networks.contributor_communities(
        load(spark, data_dir, "stored_events"), Scratch(spark)
    )


CONTRIBUTOR_COMMUNITIES_SQL = f"""
WITH RECURSIVE contributions AS (
    SELECT DISTINCT actor.login, repo.id AS repo_id FROM stored_events
    WHERE type IN ('PushEvent', 'PullRequestEvent') AND actor.login <> '' AND NOT {sql.IS_BOT} AND repo.id IS NOT NULL
),
labels(repo_id, community_id) USING KEY (repo_id) AS (
    SELECT DISTINCT repo_id, repo_id FROM contributions
    UNION ALL
    SELECT theirs.repo_id, min(changed.community_id)
    FROM labels AS changed
    JOIN contributions AS ours ON ours.repo_id = changed.repo_id
    JOIN contributions AS theirs ON theirs.login = ours.login
    JOIN recurring.labels AS known ON known.repo_id = theirs.repo_id AND known.community_id > changed.community_id
    GROUP BY theirs.repo_id
),
sizes AS (
    SELECT community_id, count(DISTINCT repo_id) AS community_repos, count(DISTINCT login) AS community_developers
    FROM labels JOIN contributions USING (repo_id) GROUP BY community_id
)
SELECT repo_id, community_id, community_repos, community_developers FROM labels JOIN sizes USING (community_id)
"""


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories and users by PageRank over stars, forks and pushes."""
    return networks.influence_rank(
        load(spark, data_dir, "stored_events"), Scratch(spark)
    )


REPO_INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT if(type = 'PushEvent', project, person) AS src, if(type = 'PushEvent', person, project) AS dst
    FROM (SELECT *, ['actor', actor.login] AS person, ['repo', repo.name] AS project FROM stored_events)
    WHERE type IN ('WatchEvent', 'ForkEvent', 'PushEvent') AND actor.login <> '' AND repo.name <> ''
      AND NOT {sql.IS_BOT}
),
nodes AS (
    SELECT node, sum(outgoing) AS degree, count(*) OVER () AS n
    FROM (SELECT unnest([src, dst]) AS node, unnest([1, 0]) AS outgoing FROM edges) GROUP BY node
),
scores(step, node, degree, score) AS (
    SELECT 0, node, degree, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node, degree, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n)
    FROM nodes
    JOIN (SELECT max(step) AS step, sum(if(degree = 0, score, 0)) AS stranded FROM scores) ON step < 20
    LEFT JOIN (SELECT dst, sum(score / degree) AS received FROM scores JOIN edges ON src = node GROUP BY dst)
        ON dst = node
)
SELECT node[1] AS kind, node[2] AS name, score FROM scores WHERE step = 20
"""


def push_chain_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each branch's pushes into contiguous chains, to detect missing pushes or rewritten history."""
    return networks.push_chains(load(spark, data_dir, "stored_events"), Scratch(spark))


PUSH_CHAIN_LINEAGE_SQL = f"""
WITH RECURSIVE pushes AS (
    SELECT row_seq, repo.id AS repo_id, payload.ref, payload.head, payload.before AS start_sha,
           row_number() OVER (ORDER BY {sql.EVENT_TIME}, row_seq) AS place
    FROM stored_events
    WHERE type = 'PushEvent' AND {sql.EVENT_TIME} IS NOT NULL AND repo.id IS NOT NULL AND payload.ref IS NOT NULL
      AND payload.head IS NOT NULL
),
links AS (
    SELECT push.row_seq, earlier.row_seq AS parent
    FROM pushes AS push
    ASOF LEFT JOIN pushes AS earlier
        ON earlier.repo_id = push.repo_id AND earlier.ref = push.ref AND earlier.head = push.start_sha
        AND push.place > earlier.place
),
chains(row_seq, root_seq, depth) AS (
    SELECT row_seq, row_seq, CAST(0 AS BIGINT) FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.row_seq, root_seq, depth + 1 FROM chains JOIN links ON links.parent = chains.row_seq
)
SELECT row_seq, repo_id, ref, root_seq, depth FROM chains JOIN pushes USING (row_seq)
"""
