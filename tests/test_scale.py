"""Tests for data skew, long chains and physical query plans."""

import re
import threading
from functools import partial
from itertools import combinations, pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from acquaint.learning import factors
from acquaint.operators import (
    components,
    graph,
    hub_groups,
    introductions,
    pairs,
    propagation,
    ranking,
    recommenders,
    studies,
    three_hops,
    triangles,
)
from acquaint.plans import joins, lineage, ordering, sizes
from acquaint.plans.routes import MessageRouter
from acquaint.settings import BROADCAST_BYTES, HUB_DEGREE
from acquaint.sources.tables import read_table
from tests.frames import (
    SOCIAL_ARCS,
    make_edges_df,
    max_partition_fraction,
    lists,
    parse_arcs,
    rows,
    make_star_graph,
    make_users_df,
)
from tests.stops import link_events


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_common_friends_scales_to_hub_with_billion_pairs(spark):
    recs = lineage.checkpoint(
        recommenders.recommend_common_friends(make_star_graph(spark, 32_000), k=2)
    )
    assert recs.count() == 64_000
    assert lists(recs.where("user_id IN (0, 2, 32000)")) == {
        2: [(1, 1), (3, 1)],
        32_000: [(1, 1), (2, 1)],
    }


def test_common_friends_scales_to_many_identical_adjacency_lists(spark):
    bipartite_edges = spark.range(100, 20_100).selectExpr(
        "id AS src", "explode(sequence(0L, 9L)) AS dst"
    )
    edges = bipartite_edges.union(
        make_edges_df(spark, parse_arcs("100>101 9000>50 9001>50"))
    )
    recs = lineage.checkpoint(recommenders.recommend_common_friends(edges, k=2))
    assert recs.count() == 2 * 20_011
    assert lists(recs.where("user_id IN (0, 50, 100, 102, 9000)")) == {
        0: [(1, 20_000), (2, 20_000)],
        50: [(0, 2), (1, 2)],
        100: [(102, 10), (103, 10)],
        102: [(100, 10), (101, 10)],
        9000: [(9001, 11), (100, 10)],
    }


def test_missing_links_include_pairs_sharing_only_a_hub(spark):
    edges = make_star_graph(spark, 3_000).union(
        make_edges_df(spark, parse_arcs("1>2 7>9 8>9"))
    )
    links = recommenders.top_missing_links(graph.friendships(edges), limit=3)
    assert rows(links) == [(1, 7, 8, 2), (2, 1, 3, 1), (3, 1, 4, 1)]


def test_counts_three_hop_paths_through_hub(spark):
    friends = graph.friendships(
        make_star_graph(spark, 20_000).union(
            make_edges_df(spark, parse_arcs("7>8 8>9"))
        )
    )
    recs = three_hops.recommend_three_hop_paths(friends, k=2).where(
        "user_id IN (0, 1, 7)"
    )
    assert rows(recs) == [
        (1, 1, 8, 1, 2),
        (1, 2, 7, 1, 1),
        (7, 1, 9, 2, 2),
        (7, 2, 1, 1, 1),
    ]


def test_closure_rates_count_pairs_of_hub_neighbours(spark):
    edges = graph.friendships(
        make_star_graph(spark, 20_000).union(
            make_edges_df(spark, parse_arcs("7>8 8>9"))
        )
    )
    events = link_events(spark, ["add 9>7 at 0", "add 1>2 at 0", "add 7>8 at 0"])
    rates = studies.closure_rates(edges, events).drop("link_rate")
    assert rows(rates) == [(1, 20_000 * 19_999 // 2 - 3, 1), (2, 1, 1)]


def test_triangle_counts_avoid_pair_explosion_at_hub(spark):
    counts = triangles.triangle_counts(
        make_star_graph(spark, 32_000).union(make_edges_df(spark, [(1, 2)]))
    )
    assert rows(counts.where("triangles > 0"), "user_id", "degree") == [
        (0, 32_000),
        (1, 2),
        (2, 2),
    ]


def test_factors_do_not_truncate_communities_or_memberships(spark):
    cliques = [
        (n + a, n + b)
        for n in range(4_000, 4_050, 5)
        for a, b in combinations(range(5), 2)
    ]
    bridges = [(9_000, n) for n in range(4_004, 4_050, 5)]
    edges = make_star_graph(spark, 3_000).union(make_edges_df(spark, cliques + bridges))
    factors_df = factors.learn_factors(graph.friendships(edges), iterations=1)
    assert rows(
        factors_df.where("user_id <= 3000").groupBy("factor").count(), "count"
    ) == [(3_001,)]
    assert factors_df.where("user_id = 9000").count() == 10


def make_six_hub_edges(num_users: int) -> list[tuple[int, int]]:
    """Build edges that link each user to one other user and to five or all six of the hubs."""
    user_ids = range(10, 10 + num_users)
    hub_edges = [
        (user, hub) for user in user_ids for hub in range(6) if hub != user % 7
    ]
    return hub_edges + [(user, user + 1) for user in user_ids[::2]]


def is_called_by_current_test() -> bool:
    """Return whether the caller is the test's main thread, not a concurrent query case."""
    return threading.current_thread() is threading.main_thread()


def count_join_output_rows(monkeypatch, action) -> int:
    """Return the total number of rows produced by the many-to-many joins in ``action``."""
    row_counts = []

    def fan_out_spy(*args):
        joined = joins.fan_out(*args)
        if is_called_by_current_test():
            row_counts.append(joined.count())
        return joined

    for module in (hub_groups, introductions, ordering, three_hops):
        monkeypatch.setattr(module, "fan_out", fan_out_spy)
    action()
    return sum(row_counts)


@pytest.mark.parametrize(
    "recommend",
    [recommenders.most_mutual_friends, three_hops.recommend_three_hop_paths],
)
def test_join_output_with_six_hubs_scales_linearly_with_users(
    spark, monkeypatch, recommend
):
    graphs = [
        graph.friendships(make_edges_df(spark, make_six_hub_edges(n)))
        for n in (2_000, 4_000)
    ]
    small_count, large_count = (
        count_join_output_rows(monkeypatch, partial(recommend, friends))
        for friends in graphs
    )
    assert large_count < 2.3 * small_count


def test_recommendations_with_six_hubs_are_exact(spark):
    arcs = make_six_hub_edges(600)
    adjacency = np.zeros((610, 610))
    for a, b in arcs:
        adjacency[a, b] = adjacency[b, a] = 1
    friends = graph.friendships(make_edges_df(spark, arcs))
    two_hop_counts = adjacency @ adjacency
    for recs, scores in (
        (recommenders.most_mutual_friends(friends), two_hop_counts),
        (
            three_hops.recommend_three_hop_paths(friends),
            20 * two_hop_counts + two_hop_counts @ adjacency,
        ),
    ):
        candidate_scores = scores * (1 - adjacency - np.eye(610))
        assert rows(recs, "user_id", "rank", "candidate_id") == [
            (user, rank, candidate)
            for user, user_scores in enumerate(candidate_scores)
            for rank, candidate in enumerate(
                np.argsort(-user_scores, kind="stable")[:5], 1
            )
            if user_scores[candidate]
        ]


def make_community_chain_edges(
    num_communities: int, community_size: int
) -> list[tuple[int, int]]:
    """Build a sparsely linked chain of star communities whose hub IDs are multiples of 1,000."""
    hubs = range(1_000, 1_000 * (num_communities + 1), 1_000)
    internal_edges = [
        (hub, hub + n) for hub in hubs for n in range(1, community_size + 1)
    ]
    return internal_edges + [
        (a + n, b + 2 * n) for a, b in pairwise(hubs) for n in (1, 2)
    ]


@pytest.fixture
def low_bar(spark):
    session = spark.newSession()
    session.conf.set(HUB_DEGREE.key, 8)
    return session


def test_hubs_become_supernodes_only_when_it_reduces_cost(low_bar):
    def count_supernodes(arcs):
        friends = sizes.measure(graph.friendships(make_edges_df(low_bar, arcs)))
        return three_hops._find_supernodes(friends).rows

    assert count_supernodes(make_community_chain_edges(200, 100)) == 200
    # Here, making each community hub a supernode would add a group connected to every user.
    assert (
        count_supernodes(
            make_community_chain_edges(200, 100)
            + [(0, user) for _, user in make_community_chain_edges(200, 100)]
        )
        == 1
    )


def test_ranked_row_count_scales_linearly_with_distant_supernodes(low_bar, monkeypatch):
    row_counts = []
    original_positions = ordering.positions

    def positions_spy(df, *args):
        if is_called_by_current_test():
            row_counts.append(df.count())
        return original_positions(df, *args)

    monkeypatch.setattr(three_hops, "positions", positions_spy)
    for num_communities in (10, 20):
        three_hops.recommend_three_hop_paths(
            graph.friendships(
                make_edges_df(low_bar, make_community_chain_edges(num_communities, 60))
            )
        )
    assert row_counts[1] < 2.2 * row_counts[0]


@pytest.mark.parametrize("seed", range(2))
def test_three_hop_counts_between_distant_supernodes_are_exact(low_bar, seed):
    rng = np.random.default_rng(seed)
    adjacency = np.zeros((400, 400), int)
    for hub in range(0, 400, 50):
        adjacency[hub, rng.integers(hub, min(hub + 60, 400), 70)] = 1
    adjacency[tuple(rng.integers(400, size=(2, 200)))] = adjacency[0, 50] = adjacency[
        0, 200
    ] = 1
    adjacency = (adjacency | adjacency.T) * (1 - np.eye(400, dtype=int))
    two_hop_counts = adjacency @ adjacency
    three_hop_counts = two_hop_counts @ adjacency
    candidate_scores = (20 * two_hop_counts + three_hop_counts) * (
        1 - adjacency - np.eye(400)
    )
    friends = make_edges_df(low_bar, np.argwhere(adjacency).tolist())
    k = 60 if seed else 5
    assert rows(three_hops.recommend_three_hop_paths(friends, k)) == [
        (
            user,
            rank,
            candidate,
            two_hop_counts[user, candidate],
            three_hop_counts[user, candidate],
        )
        for user, user_scores in enumerate(candidate_scores)
        for rank, candidate in enumerate(np.argsort(-user_scores, kind="stable")[:k], 1)
        if user_scores[candidate]
    ]


def test_exclude_friends_triggers_no_spark_job(spark):
    spark.sparkContext.setJobGroup("excluding", "")
    edges = make_edges_df(spark, SOCIAL_ARCS)
    pairs.exclude_friends(edges.toDF("user_id", "candidate_id"), edges)
    joins.lookup_join(edges, graph.out_degree(edges), ["src"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("excluding")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_hot_keys_are_split_without_aqe(spark, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    edges = make_star_graph(session, 40_000).toDF("dst", "src")
    joined = lineage.checkpoint(
        joins.fan_out(edges, graph.out_degree(edges), ["src"], ["src"])
    )
    assert joined.count() == 40_000 and max_partition_fraction(joined) < 0.55


def test_skewed_join_is_complete_and_spread_across_partitions(cluster):
    left = cluster.range(300).selectExpr("id DIV 299 AS key", "id AS x")
    joined = lineage.checkpoint(
        joins.fan_out(left, left.toDF("key", "y"), ["key"], ["x"])
    )
    assert joined.count() == joined.distinct().count() == 299 * 299 + 1
    assert max_partition_fraction(joined) < 0.3


def test_lookup_join_allows_aqe_to_split_hot_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1_000
    )
    edges = make_star_graph(session, 20_000).toDF("dst", "src")
    joined = joins.lookup_join(edges, graph.out_degree(edges), ["src"]).distinct()
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan_of(joined)


def test_messages_from_hot_vertex_are_spread_across_partitions(cluster):
    with MessageRouter(make_star_graph(cluster, 2_000).toDF("dst", "src")) as router:
        messages = lineage.checkpoint(router.send(cluster.range(1).toDF("node")))
    assert messages.count() == messages.distinct().count() == 2_000
    assert max_partition_fraction(messages) < 0.5


def test_superstep_shuffles_messages_but_not_edges(spark, plan_of):
    with MessageRouter(make_edges_df(spark, SOCIAL_ARCS)) as router:
        first_step = router.send(spark.range(3).toDF("node")).distinct()
        second_step = router.send(first_step).distinct()
        cached_exchanges = plan_of(first_step).count("Exchange hashpartitioning") - 2
        assert (
            plan_of(second_step).count("Exchange hashpartitioning")
            == 2 * cached_exchanges + 3
        )


def test_lazy_superstep_runs_after_edges_are_unpersisted(spark):
    with MessageRouter(make_edges_df(spark, SOCIAL_ARCS)) as router:
        messages = router.send(spark.range(1, 2).toDF("node"))
    assert rows(messages) == [(2,), (3,)]


def test_positions_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = session.range(1_000).selectExpr("id DIV 900 AS part", "id")
    ranked = ordering.positions(values, ["part"], [F.desc("id")])
    assert rows(ranked, "id", "rank") == [
        (i, (900 if i < 900 else 1_000) - i) for i in range(1_000)
    ]


def test_running_totals_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = session.range(1_000).selectExpr(
        "id DIV 900 AS part", "id", "2L n", "id % 500 AS top"
    )
    totals = ordering.running_totals(values, ["part"], ["id"], n=F.sum, top=F.max)
    assert rows(totals, "id", "n", "top") == [
        (i, 2 * (i % 900 + 1), min(i, 499) if i < 900 else i - 500)
        for i in range(1_000)
    ]


def test_bfs_sends_messages_only_from_frontier(spark, monkeypatch):
    session = spark.newSession()
    message_counts = []
    original_send = MessageRouter.send

    def send_spy(router, state):
        messages = original_send(router, state)
        if state.sparkSession is session:
            message_counts.append(messages.where("length > 0").count())
        return messages

    monkeypatch.setattr(MessageRouter, "send", send_spy)
    friends = graph.friendships(make_edges_df(session, list(combinations(range(8), 2))))
    assert (
        propagation.degrees_of_separation(friends, make_users_df(session, [0])).count()
        == 7
    )
    assert message_counts == [7, 49, 0]


def test_core_numbers_send_only_decreased_estimates(spark, monkeypatch):
    message_counts = []
    original_send = MessageRouter.send

    def send_spy(router, state):
        messages = original_send(router, state)
        if is_called_by_current_test():
            message_counts.append(messages.count() - 21)
        return messages

    monkeypatch.setattr(MessageRouter, "send", send_spy)
    friends = graph.friendships(
        make_edges_df(spark, [*combinations(range(20), 2), (0, 20)])
    )
    cores = propagation.core_numbers(friends)
    assert rows(cores.groupBy("core_number").count()) == [(1, 1), (19, 20)]
    assert message_counts == [382, 20, 0]


def test_components_and_core_numbers_converge_quickly_on_long_chains(spark):
    ring = [*range(12_000), 0]
    tail = [0, *range(20_000, 23_000)]
    edges = make_edges_df(spark, [*pairwise(ring), *pairwise(tail), (-1, -2)])
    component_sizes = components.connected_components(edges).drop("user_id").distinct()
    assert rows(component_sizes) == [(-2, 2), (0, 15_000)]
    cores = propagation.core_numbers(graph.friendships(edges))
    assert rows(cores.groupBy("core_number").count()) == [(1, 3_002), (2, 12_000)]


def test_distances_converge_quickly_on_long_chains(spark, monkeypatch):
    ring = [*range(1_000), 0]
    tail = [0, *range(5_001, 6_001)]
    edges = make_edges_df(
        spark, [*pairwise(ring), *pairwise(tail), *pairwise([-1, -2, -3, -1])]
    )
    send_calls, original_send = [], MessageRouter.send
    monkeypatch.setattr(
        MessageRouter,
        "send",
        lambda *args: send_calls.append(is_called_by_current_test())
        or original_send(*args),
    )
    distances = propagation.degrees_of_separation(
        graph.friendships(edges), make_users_df(spark, [500])
    )
    assert 0 < sum(send_calls) <= 6
    assert rows(distances, "node", "hops", "first_friend_id") == [
        *((node, 500 - node, 499) for node in range(500)),
        *((node, node - 500, 501) for node in range(501, 1_000)),
        *((node, node - 4_500, 499) for node in tail[1:]),
    ]


def test_core_numbers_converge_quickly_on_long_chain_inside_core(spark):
    fan_graph = make_star_graph(spark, 3_000).union(
        make_edges_df(spark, list(pairwise(range(1, 3_001))))
    )
    cores = propagation.core_numbers(graph.friendships(fan_graph))
    assert rows(cores.groupBy("core_number").count()) == [(2, 3_001)]


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(
        ranking.top_k_per_model(read_table(spark, data_dirs["odd"], "candidate_scores"))
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dirs, plan_of):
    plan = plan_of(graph.symmetrize_edges(read_table(spark, data_dirs["odd"], "edges")))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_large_graph_plan_has_no_broadcast_cross_join_or_python_udf(cluster, plan_of):
    plan = plan_of(
        recommenders.recommend_common_friends(make_edges_df(cluster, SOCIAL_ARCS))
    )
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|Python", plan)


def test_size_estimate_includes_string_and_array_bytes(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array(repeat('y', 500)) AS list"
    )
    measured = sizes.measure(wide_df)
    assert measured.rows == 10 and 15_000 < measured.size < 16_000


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10000 splits"):
        sizes.collect_bounded(spark.range(20_000), "splits")


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert lineage.new_work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
