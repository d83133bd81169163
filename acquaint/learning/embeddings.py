"""Low-dimensional embeddings that place users of the same community close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_positive
from acquaint.operators.graph import confirmed_friendships, out_degree, with_self_loops
from acquaint.operators.propagation import label_propagation
from acquaint.plans.joins import lookup_join
from acquaint.plans.lineage import Workspace, checkpoint, checkpoint_step, rolling_store
from acquaint.plans.routes import MessageRouter
from acquaint.plans.sizes import MeasuredTable, measure
from acquaint.settings import TILE_ROWS, get_partition_count_for_rows
from acquaint.sources.tables import write_table

# Label propagation iterations used to decide which users' vectors to co-locate in one task.
CLUSTERING_ITERATIONS = 3


def learn_embeddings(
    friends: DataFrame, dimensions: int = 32, iterations: int = 4, seed: int = 1
) -> DataFrame:
    """Compute ``(user_id, degree, embedding)`` with unit-length vectors from a symmetric graph.

    Runs power iteration on a block of random vectors (Lin and Cohen, 2010; Chen et al., 2019):
    averaging over neighbors quickly damps all but the leading eigenvectors, which vary little
    within a community. Initial values are scaled down by degree so that no hub dominates.
    """
    require_positive(dimensions=dimensions, iterations=iterations)
    friends = checkpoint(friends)
    edges = with_self_loops(friends).drop("is_self")
    degrees = checkpoint_step(out_degree(edges))
    grouped_edges = _group_arcs_by_community(friends, edges, degrees)
    vector_columns = [f"x{axis}" for axis in range(dimensions)]
    vectors = degrees.selectExpr(
        "src AS node",
        *(
            f"xxhash64({seed}, '{x}', src) / sqrt(degree) AS {x}"
            for x in vector_columns
        ),
    )
    aggregations = [
        F.expr("count(*) - 1 AS degree"),
        *(F.expr(f"sum({x}) / count(*) AS {x}") for x in vector_columns),
    ]
    store = rolling_store()
    num_partitions = get_partition_count_for_rows(
        friends.sparkSession, grouped_edges.rows * dimensions // 2
    )
    with MessageRouter(grouped_edges) as router:
        for _ in range(iterations):
            routed_vectors = router.send(vectors.drop("degree")).repartition(
                num_partitions, "node"
            )
            messages = routed_vectors.select(
                F.explode("receivers").alias("node"), *vector_columns
            )
            vectors = store(messages.groupBy("node").agg(*aggregations))
    norm_sql = f"sqrt({' + '.join(f'{x} * {x}' for x in vector_columns)})"
    return vectors.selectExpr("*", f"{norm_sql} AS length").selectExpr(
        "node AS user_id",
        "degree",
        f"array({', '.join(f'{x} / length' for x in vector_columns)}) AS embedding",
    )


def evaluate_embeddings(
    embeddings: DataFrame, friends: DataFrame, truth: DataFrame
) -> DataFrame:
    """Compute ``(pairs, n_pairs, mean_cosine)`` for ``heldout`` non-friends and for ``all`` pairs.

    The cosine similarities of all ordered pairs sum to the squared norm of the summed vectors
    minus the number of users.
    """
    pairs = (
        truth.selectExpr("user_id AS src", "friend_id AS dst")
        .where("src != dst")
        .distinct()
    )
    pairs = pairs.join(friends, ["src", "dst"], "left_anti")
    vectors = measure(embeddings)
    for endpoint in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            vectors.view(f"user_id AS {endpoint}", f"embedding AS at_{endpoint}"),
            [endpoint],
        )
    cosine_sql = "aggregate(zip_with(at_src, at_dst, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    heldout_metrics = pairs.selectExpr(
        "'heldout' AS pairs", "count(*) AS n_pairs", f"avg({cosine_sql}) AS mean_cosine"
    )
    all_pairs_metrics = (
        vectors.frame.selectExpr("posexplode(embedding) AS (axis, x)")
        .groupBy("axis")
        .agg(F.expr("sum(x) AS total"), F.expr("count(*) AS n"))
        .selectExpr("coalesce(max(n), 0) AS n", "sum(total * total) AS square")
        .selectExpr(
            "'all'", "n * (n - 1) DIV 2", "try_divide(square - n, n * (n - 1D))"
        )
    )
    return heldout_metrics.union(all_pairs_metrics)


def run_embeddings(edges: DataFrame, truth: DataFrame, output: str) -> DataFrame:
    """Embed the users who have reciprocal friendships and write ``output/embeddings``.

    The held-out table ``truth`` is used only for the metrics in ``output/quality``.
    """
    friends = checkpoint(confirmed_friendships(edges))
    embeddings = write_table(learn_embeddings(friends), f"{output}/embeddings")
    write_table(evaluate_embeddings(embeddings, friends, truth), f"{output}/quality")
    return embeddings


def _group_arcs_by_community(
    friends: DataFrame, edges: DataFrame, degrees: DataFrame
) -> MeasuredTable:
    """Build ``(src, dst, receivers)`` edges from each user to their community, with adjacency lists.

    Members of a community share most of their friends, so most of their messages are
    pre-aggregated before the shuffle. Long adjacency lists and large communities are salted into
    buckets of about ``TILE_ROWS``.
    """
    tile_rows = TILE_ROWS.of(friends.sparkSession)
    with Workspace() as workspace:
        high_degree_nodes = measure(degrees.where(f"degree > {tile_rows}"))
        adjacency_salt = F.expr(
            f"pmod(xxhash64(dst), coalesce(degree, 0) DIV {tile_rows} + 1) AS piece"
        )
        adjacency_lists = lookup_join(
            edges, high_degree_nodes, ["src"], "left"
        ).groupBy("src", adjacency_salt)
        adjacency_lists = adjacency_lists.agg(F.expr("collect_list(dst) AS receivers"))
        labels = label_propagation(friends, CLUSTERING_ITERATIONS).withColumnRenamed(
            "user_id", "src"
        )
        community_salt = f"pmod(xxhash64(src), community_size DIV {tile_rows} + 1)"
        grouped_edges = adjacency_lists.join(labels, "src").selectExpr(
            "src",
            f"xxhash64(community_id, {community_salt}, piece) AS dst",
            "receivers",
        )
        return measure(grouped_edges, workspace.keep)
