"""Tests that shards are balanced, keep most friendships local and are written in full."""

import math
from itertools import combinations

from acquaint.jobs.sharding import shard_graph
from acquaint.queries import sql, structure
from tests.cases import parametrize_datasets
from tests.frames import make_edges_df, rows

SHARD_EDGE_COUNTS_SQL = """
    SELECT src, x.shard, count(*), count(*) FILTER (x.shard = y.shard)
    FROM friends LEFT JOIN result x ON x.user_id = src LEFT JOIN result y ON y.user_id = dst
    GROUP BY ALL ORDER BY 1"""


@parametrize_datasets(structure.shard_graph_job, "dirty", "cluster", "empty")
def test_shards_are_balanced_and_preserve_locality(outcome):
    assert outcome.rows("FROM result ORDER BY 1") == outcome.rows(
        sql.FRIENDS, SHARD_EDGE_COUNTS_SQL
    )
    num_users = len(outcome.table)
    shard_sizes = outcome.rows("SELECT shard, count(*) FROM result GROUP BY 1")
    assert all(
        0 <= shard < 16 and size <= math.ceil(105 * num_users / 1600)
        for shard, size in shard_sizes
    )
    if num_users >= 3_000:
        assert (
            outcome.value("SELECT sum(local_friends) / sum(degree) FROM result") > 0.68
        )


def test_each_shard_contains_one_clique_and_its_cross_shard_edges(spark, tmp_path):
    cliques = [
        (n + a, n + b) for n in (10, 20, 30) for a, b in combinations(range(6), 2)
    ]
    arcs = [*cliques, (10, 20), (21, 30)]
    edges = make_edges_df(spark, [*arcs, (20, 10), (5, 5), (6, None)], "string")
    shard_by_user = dict(
        rows(shard_graph(edges, str(tmp_path), shards=3), "user_id", "shard")
    )
    assert (
        len({(user[0], shard) for user, shard in shard_by_user.items()})
        == len({*shard_by_user.values()})
        == 3
    )
    symmetric_edges = [(str(a), str(b)) for arc in arcs for a, b in (arc, arc[::-1])]
    output_df = spark.read.parquet(f"{tmp_path}/friendships")
    assert rows(output_df) == sorted(
        (a, b, shard_by_user[b], shard_by_user[a]) for a, b in symmetric_edges
    )
