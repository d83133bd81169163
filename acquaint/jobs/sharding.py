"""Partition the friendship graph into shards for serving recommendations from multiple hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.graph import friendships
from acquaint.operators.sharding import DEFAULT_SHARDS, assign_shards
from acquaint.plans.joins import join_endpoint_labels
from acquaint.plans.lineage import Workspace, spool
from acquaint.plans.sizes import measure
from acquaint.sources.files import reserve_output_dir, overwrite_writer
from acquaint.sources.tables import resolve_id_type, write_table


def shard_graph(
    edges: DataFrame, output: str, shards: int = DEFAULT_SHARDS, slack_percent: int = 5
) -> DataFrame:
    """Assign each user with at least one friend to a shard, co-locating friends where possible.

    Writes and returns ``output/users`` as ``(user_id, shard, degree, local_friends)``.
    ``output/friendships/shard=N`` contains every friendship of that shard's users as
    ``(user_id, friend_id, friend_shard)``. Rerunning the job overwrites both.
    """
    resolve_id_type(edges, "the edge table", "src", "dst")
    with Workspace():
        friends = spool(friendships(edges))
        shard_assignments = measure(assign_shards(friends, shards, slack_percent))
        sharded_edges = join_endpoint_labels(
            friends, shard_assignments.view("user_id AS node", "shard AS label")
        )
        sharded_edges = spool(
            sharded_edges.selectExpr(
                "src AS user_id",
                "dst AS friend_id",
                "dst_label AS friend_shard",
                "src_label shard",
            )
        )

        writer = overwrite_writer(sharded_edges.hint("rebalance", "shard")).partitionBy(
            "shard"
        )
        friendships_dir = reserve_output_dir(
            edges.sparkSession, f"{output}/friendships"
        )
        writer.option("partitionOverwriteMode", "static").parquet(friendships_dir)
        users = sharded_edges.groupBy("user_id", "shard").agg(
            F.expr("count(*) AS degree"),
            F.expr("count_if(shard = friend_shard) AS local_friends"),
        )
        return write_table(users, f"{output}/users")
