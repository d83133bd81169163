"""Tests for strongly connected components against a breadth-first search reference."""

from collections import defaultdict

from acquaint.operators import strong_components as search
from acquaint.plans.lineage import observed
from acquaint.queries import sql, structure
from tests.cases import Case, parametrize_cases
from tests.frames import make_edges_df, parse_arcs, rows


def find_reachable_nodes(
    start: int, neighbours: dict[int, set], excluded: dict
) -> set[int]:
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {
            neighbour
            for node in frontier
            for neighbour in neighbours[node]
            if neighbour not in excluded
        } - visited
        visited |= frontier
    return visited


def find_strongly_connected_components(arcs: list[tuple]) -> list[tuple]:
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    assignments = {}
    for src, dst in arcs:
        successors[src].add(dst)
        predecessors[dst].add(src)
    for user in sorted({*successors, *predecessors}):
        if user not in assignments:
            component = find_reachable_nodes(
                user, successors, assignments
            ) & find_reachable_nodes(user, predecessors, assignments)
            out_neighbours = {
                neighbour for member in component for neighbour in successors[member]
            }
            kind = (
                "open"
                if out_neighbours - component
                else "trap" if out_neighbours else "dead_end"
            )
            assignments |= {
                member: (member, user, len(component), kind) for member in component
            }
    return sorted(assignments.values())


@parametrize_cases(
    [
        *(
            Case(structure.strongly_connected_components, dataset)
            for dataset in ("dirty", "empty")
        ),
        Case(structure.strongly_connected_components, "odd", as_cluster=True),
    ]
)
def test_components_match_reference_implementation(outcome):
    arcs = outcome.database.sql(sql.build_query(sql.ARCS, "FROM arcs")).fetchall()
    actual = sorted(tuple(row.values()) for row in outcome.table.to_pylist())
    assert actual == find_strongly_connected_components(arcs)


def test_long_directed_cycle_converges_in_few_iterations(spark, monkeypatch):
    observed_calls = []

    def observed_spy(*args, **aggregates):
        observed_calls.append(aggregates)
        return observed(*args, **aggregates)

    monkeypatch.setattr(search, "observed", observed_spy)
    ring = [(100 + i, 100 + (i + 1) % 500) for i in range(500)]
    arcs = ring + parse_arcs("1>2 2>3 3>1 3>4 4-5 5>6 6>4 2>7 7>7 1>8 1>8 0>1")
    assert rows(
        search.strong_components(make_edges_df(spark, arcs))
    ) == find_strongly_connected_components(arcs)
    assert len(observed_calls) < 50
