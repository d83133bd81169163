"""Test that multi-pass recommendation allocation matches sequential greedy allocation."""

from collections import Counter

import pytest

from acquaint.operators import allocation
from acquaint.operators.allocation import allocate_recommendations
from acquaint.queries import recommendations, sql
from acquaint.settings import PAIRS_PER_PASS
from tests.cases import Case, parametrize_cases
from tests.frames import make_edges_df, frame, rows

SCORES_SCHEMA = "model string, user_id bigint, candidate_id bigint, score double"

ALLOWED_PAIRS_SQL = sql.build_query(
    sql.VALID_SCORES,
    """SELECT model, user_id, candidate_id, score
    FROM usable ANTI JOIN edges ON src = user_id AND dst = candidate_id
    WHERE user_id <> candidate_id""",
)


def reference_greedy_allocation(
    pairs: list[tuple], k: int, exposure: int
) -> list[tuple]:
    rec_counts = Counter()
    exposure_counts = Counter()
    allocated = []
    for model, user, candidate, score in sorted(
        pairs, key=lambda pair: (-pair[3], pair)
    ):
        if rec_counts[model, user] < k and exposure_counts[model, candidate] < exposure:
            rec_counts[model, user] += 1
            exposure_counts[model, candidate] += 1
            allocated.append((model, user, rec_counts[model, user], candidate, score))
    return sorted(allocated)


@parametrize_cases(
    [
        Case(recommendations.allocate_recommendations, dataset)
        for dataset in ("dirty", "odd", "empty")
    ]
)
def test_allocation_matches_greedy_reference(outcome):
    expected = reference_greedy_allocation(
        outcome.database.sql(ALLOWED_PAIRS_SQL).fetchall(), 5, 5
    )
    assert sorted(tuple(row.values()) for row in outcome.table.to_pylist()) == expected


def test_users_get_next_candidate_when_exposure_cap_is_reached(cluster):
    popular = [("m", user, 100, 9.0) for user in range(30)]
    tied = [
        ("m", user, 200 + user // 4, -0.0 if user % 2 else 0.0) for user in range(30)
    ]
    single_user = [("m", 7, candidate, -1.0) for candidate in range(300, 330)]
    pairs = [*popular, *tied, *single_user, ("M", 29, 100, -5.0)]
    recs_df = allocate_recommendations(
        frame(cluster, SCORES_SCHEMA, pairs), make_edges_df(cluster, []), 2, 3
    )
    assert rows(recs_df) == reference_greedy_allocation(pairs, k=2, exposure=3)


@pytest.mark.parametrize(
    ("blocks", "size", "turn_pairs", "most_passes"),
    [(1, 500, 10**6, 2), (3, 40, 1_000, 3)],
)
def test_blocks_of_tied_scores_take_few_passes(
    spark, monkeypatch, blocks, size, turn_pairs, most_passes
):
    session = spark.newSession()
    passes = []
    still_open = allocation._still_open
    session.conf.set(PAIRS_PER_PASS.key, turn_pairs)

    def spy_still_open(pairs, *args):
        passes.append(pairs.sparkSession is session)
        return still_open(pairs, *args)

    monkeypatch.setattr(allocation, "_still_open", spy_still_open)
    id_ranges = [range(1_000 * block, 1_000 * block + size) for block in range(blocks)]
    pairs = [
        ("m", user, -1 - other, 1.0)
        for ids in id_ranges
        for user in ids
        for other in ids
    ]
    recs_df = allocate_recommendations(
        frame(session, SCORES_SCHEMA, pairs), make_edges_df(session, [])
    )
    assert (
        rows(recs_df) == reference_greedy_allocation(pairs, 5, 5)
        and sum(passes) <= most_passes
    )


def test_exposure_must_be_positive(spark):
    with pytest.raises(ValueError, match="exposure"):
        allocate_recommendations(
            frame(spark, SCORES_SCHEMA, []), make_edges_df(spark, []), exposure=0
        )
