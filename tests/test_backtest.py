"""Test that a backtest recommends from each graph snapshot using the original user IDs."""

from datetime import date

from acquaint.operators import studies
from tests.frames import make_edges_df, parse_arcs, rows


def test_each_cutoff_uses_graph_with_original_ids(spark, monkeypatch):
    session = spark.newSession()
    graph_schemas = []
    recommend = studies.most_mutual_friends

    def spy_recommend(friends, targets, k):
        if targets.sparkSession is session:
            graph_schemas.append(friends.dtypes)
        return recommend(friends, targets, k)

    monkeypatch.setattr(studies, "most_mutual_friends", spy_recommend)
    month_expr = "CASE src + dst WHEN 4 THEN 5 WHEN 6 THEN 8 ELSE 1 END"
    edges = make_edges_df(session, parse_arcs("1-2 2-3 3-4 1-3 2-4")).selectExpr(
        "*", f"make_timestamp(2024, {month_expr}, 15, 0, 0, 0) AS added_at"
    )
    metrics_df = studies.temporal_backtest(edges, [date(2024, 4, 1), date(2024, 7, 1)])
    assert rows(
        metrics_df, "cutoff", "n_users", "test_total", "pred_total", "hits"
    ) == [
        (date(2024, 4, 1), 2, 2, 2, 2),
        (date(2024, 7, 1), 2, 2, 3, 2),
    ]
    assert graph_schemas == 2 * [[("src", "bigint"), ("dst", "bigint")]]
