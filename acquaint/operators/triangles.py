"""Triangle enumeration and counting: the mutual friends of users who are already friends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acquaint.operators.graph import to_bidirectional_arcs, linked_pairs, out_degree
from acquaint.plans.joins import fan_out, lookup_join
from acquaint.plans.sizes import Table, measure


def triangles(links: Table) -> DataFrame:
    """Return each triangle ``(x, y, z)`` once, with ``y < z``, given distinct pairs ``a < b``.

    Any extra column ``c`` of ``links`` is passed through as ``xy_c``, ``xz_c`` and ``yz_c``. Links
    are oriented toward their higher-degree endpoint and only a vertex's outgoing links are paired,
    so a hub pairs none and no vertex pairs more than the square root of twice the number of links.
    """
    links = measure(links)
    extra_columns = [name for name in links.frame.columns if name not in ("a", "b")]
    degrees = measure(out_degree(to_bidirectional_arcs(links.frame)))
    with_degrees = links.frame
    for endpoint in ("a", "b"):
        with_degrees = fan_out(
            with_degrees,
            degrees.view(f"src AS {endpoint}", f"degree AS {endpoint}_degree"),
            [endpoint],
        )
    oriented = measure(
        with_degrees.selectExpr(
            "if(a_degree <= b_degree, a, b) AS a",
            "if(a_degree <= b_degree, b, a) AS b",
            *extra_columns,
        )
    )

    def alias_link_columns(first: str, second: str) -> list[str]:
        return [
            f"a AS {first}",
            f"b AS {second}",
            *(f"{c} AS {first}{second}_{c}" for c in extra_columns),
        ]

    xy_links = oriented.view(*alias_link_columns("x", "y"))
    xz_links = oriented.view(*alias_link_columns("x", "z"))
    wedges = fan_out(xy_links.frame, xz_links, ["x"], ["x"])
    return lookup_join(
        wedges.where("y < z"), links.view(*alias_link_columns("y", "z")), ["y", "z"]
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``degree``, ``triangles`` and the ``clustering`` coefficient per user with a friend."""
    links = measure(linked_pairs(edges.where("src != dst")).select("a", "b"))
    endpoints = links.frame.selectExpr(
        "explode(array(a, b)) AS user_id", "false AS is_corner"
    )
    triangle_vertices = triangles(links).selectExpr("explode(array(x, y, z))", "true")
    return (
        endpoints.union(triangle_vertices)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(NOT is_corner) AS degree"),
            F.expr("count_if(is_corner) AS triangles"),
        )
        .selectExpr(
            "*",
            "if(degree > 1, 2 * triangles / (degree * (degree - 1D)), 0) AS clustering",
        )
    )


def mutual_friends_when_added(edges: DataFrame) -> DataFrame:
    """Count each friendship's mutual friends, both now and before its start time (``since``)."""
    links = linked_pairs(edges.where("src != dst"), "min(added_at) AS since")
    links = measure(links.select("a", "b", "since"))
    triangle_links = triangles(links).selectExpr("""stack(3,
            least(x, y), greatest(x, y), xz_since < xy_since AND yz_since < xy_since,
            least(x, z), greatest(x, z), xy_since < xz_since AND yz_since < xz_since,
            y, z, xy_since < yz_since AND xz_since < yz_since
        ) AS (a, b, came_last)""")
    counts = triangle_links.groupBy("a", "b").agg(
        F.expr("count(*) AS mutual_now"), F.expr("count_if(came_last) AS mutual_before")
    )
    return links.frame.join(counts, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "since",
        "coalesce(mutual_now, 0) AS mutual_now",
        "if(since IS NULL, NULL, coalesce(mutual_before, 0)) AS mutual_before",
    )
