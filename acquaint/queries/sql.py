"""Common table expressions (CTEs) shared by the ``*_SQL`` statements, in DuckDB's dialect.

The statements favour readability over performance: they enumerate every pair and every path.
"""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + final_select


def top_k_cte(
    order_by: str = "score DESC", by: str = "user_id", k: int | str = 5
) -> str:
    """Build the ``recs`` CTE: top ``k`` rows of ``scored`` per group, lower id first on ties."""
    return f"""recs AS (
        SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order_by}, candidate_id) AS rank
        FROM scored QUALIFY rank <= {k})"""


def parse_bigint(token: str) -> str:
    """Build an expression that parses a token as a 64-bit integer, or yields null if invalid."""
    return f"if(regexp_full_match({token}, '[+-]?[0-9]+'), try_cast({token} AS BIGINT), NULL)"


def users_cte(table: str) -> str:
    """Build the ``users`` CTE: the distinct non-null user ids in ``table``."""
    return f"users AS (SELECT DISTINCT user_id FROM {table} WHERE user_id IS NOT NULL)"


SPACE_TOKENS = "if(rtrim(line, ' ') = '', [], string_split(rtrim(line, ' '), ' '))"
WHITESPACE_TOKENS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
ROUNDED_SCORE_ORDER = "round(score, 10) DESC"
METRIC_PERCENTAGES = """if(pred_total = 0, 0, hits / pred_total * 100) AS precision_pct,
    if(test_total = 0, 0, hits / test_total * 100) AS recall_pct"""
RECOMMENDATIONS = "SELECT user_id, rank, candidate_id, score FROM recs"

ARCS = "arcs AS (SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
DISTINCT_ARCS = ARCS.replace("SELECT", "SELECT DISTINCT")
STRING_ARCS = f"""arcs AS (
    SELECT t[1] AS src, t[2] AS dst FROM (SELECT {SPACE_TOKENS} AS t FROM edge_lines) WHERE len(t) > 1)"""
INTEGER_ARCS = f"""arcs AS (
    SELECT {parse_bigint("t[1]")} AS src, {parse_bigint("t[2]")} AS dst
    FROM (SELECT {WHITESPACE_TOKENS} AS t FROM edge_lines) WHERE src IS NOT NULL AND dst IS NOT NULL)"""
NODES = "nodes AS (SELECT src AS node FROM arcs UNION SELECT dst FROM arcs)"

FRIENDS = """friends AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src
    FROM edges WHERE src <> dst)"""
CONFIRMED_FRIENDS = """friends AS (
    SELECT DISTINCT x.src, x.dst
    FROM edges x SEMI JOIN edges y ON x.src = y.dst AND x.dst = y.src WHERE x.src <> x.dst)"""
DEGREES = (
    "degrees AS (SELECT src AS node, count(*) AS degree FROM friends GROUP BY ALL)"
)

GROUND_TRUTH = "truth AS (FROM heldout_links WHERE user_id IS NOT NULL)"
TEXT_GROUND_TRUTH = f"""truth AS (
    SELECT split_name, t[1] AS user_id, unnest(if(len(t) = 1, [NULL], t[2:])) AS friend_id
    FROM (SELECT split_name, {SPACE_TOKENS} AS t FROM heldout_lines) WHERE len(t) > 0)"""
TARGETS = "targets AS (SELECT split_name, user_id, count(friend_id) n_test FROM truth GROUP BY ALL)"
LABELED_RECS = """marked AS (
    SELECT t.split_name, r.*, EXISTS (
        FROM truth h WHERE h.split_name = t.split_name
            AND h.user_id = r.user_id AND h.friend_id = r.candidate_id) AS is_hit
    FROM recs r JOIN targets t ON r.user_id = t.user_id)"""
SPLIT_TOTALS = f"""{GROUND_TRUTH}, {TARGETS}, {LABELED_RECS},
    totals AS (
        SELECT split_name, count(*) AS n_users, sum(n_test)::BIGINT AS test_total,
            (SELECT count(*) FROM marked m WHERE m.split_name = t.split_name) AS pred_total,
            (SELECT count(*) FROM marked m WHERE m.split_name = t.split_name AND is_hit) AS hits
        FROM targets t GROUP BY split_name)"""

VALID_SCORES = """usable AS (
    SELECT model, user_id, candidate_id, max(score) AS score FROM candidate_scores
    WHERE user_id IS NOT NULL AND candidate_id IS NOT NULL AND isfinite(score) GROUP BY ALL)"""
MODEL_LISTS = (
    f"{VALID_SCORES}, scored AS (FROM usable), {top_k_cte(by='model, user_id')}"
)

# Each of the following defines the ``scored`` CTE: one scored row per user and candidate.
MUTUAL_FRIENDS = """scored AS (
    SELECT x.src AS user_id, y.dst AS candidate_id, count(*) AS score
    FROM friends x JOIN friends y ON x.dst = y.src AND x.src <> y.dst
    ANTI JOIN friends z ON z.src = x.src AND z.dst = y.dst GROUP BY ALL)"""
TWO_HOP_PATHS = """scored AS (
    SELECT x.src AS user_id, y.dst AS candidate_id, count(*) AS score
    FROM arcs x JOIN arcs y ON x.dst = y.src
    ANTI JOIN arcs z ON z.src = x.src AND z.dst = y.dst GROUP BY ALL)"""
CONNECTORS = """scored AS (
    SELECT DISTINCT x.dst AS user_id, x.src AS candidate_id, n - 1 AS score
    FROM arcs x JOIN (SELECT src, count(DISTINCT dst) AS n FROM arcs GROUP BY ALL) USING (src)
    ANTI JOIN arcs back ON back.src = x.dst AND back.dst = x.src WHERE n > 1)"""
LAZY_WALK = f"""{NODES},
    moves AS (
        SELECT src, dst, 0.8::DOUBLE / count(*) OVER (PARTITION BY src) AS share FROM arcs
        UNION ALL SELECT DISTINCT src, src, 0.2 FROM arcs),
    walk(step, user_id, node, mass) AS (
        SELECT 0, user_id, user_id, 1::DOUBLE FROM users
        UNION ALL
        SELECT step + 1, user_id, dst, sum(mass * share)
        FROM walk JOIN moves ON node = src WHERE step < 15 GROUP BY ALL),
    scored AS (
        SELECT user_id, node AS candidate_id, coalesce(mass, 0) AS score
        FROM users CROSS JOIN nodes LEFT JOIN (FROM walk WHERE step = 15) USING (user_id, node))"""


def personalized_pagerank_ctes(
    restart_pcts: str = "[20]",
    steps: str = "[15]",
    weighted: str = "(SELECT *, 1 AS w FROM arcs)",
) -> str:
    """Build the ``scored`` CTE by personalised PageRank over ``restart_pcts`` x ``steps``."""
    return f"""moves AS (SELECT src, dst, w / sum(w) OVER (PARTITION BY src) share FROM {weighted}),
    walk(step, restart_pct, user_id, node, mass) AS (
        SELECT 0, unnest({restart_pcts}), user_id, user_id, 1::DOUBLE FROM users
        UNION ALL
        SELECT step + 1, restart_pct, user_id, node, sum(mass) FROM (
            SELECT step, restart_pct, user_id, coalesce(dst, user_id) AS node,
                mass * (1 - restart_pct / 100) * coalesce(share, 1) AS mass
            FROM walk LEFT JOIN moves ON walk.node = src
            UNION ALL
            SELECT step, restart_pct, user_id, user_id, mass * restart_pct / 100 FROM walk)
        WHERE step < list_max({steps}) GROUP BY ALL),
    scored AS (
        SELECT step, restart_pct, user_id, node AS candidate_id, mass AS score
        FROM walk ANTI JOIN arcs ON src = user_id AND dst = node
        WHERE list_contains({steps}, step) AND node <> user_id AND mass > 0)"""


# Defines the ``ranked`` CTE; requires ``arcs`` and ``users``.
DAMPED_WALK = f"""moves AS (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM arcs),
    walk(step, user_id, node, score) AS (
        SELECT DISTINCT 0, user_id, src, (src = user_id)::DOUBLE FROM users CROSS JOIN arcs
        UNION ALL
        SELECT step + 1, user_id, dst, 0.2 * sum(score / degree) + if(user_id = 0, 0, 0.8)
        FROM walk JOIN moves ON node = src WHERE step < 2 GROUP BY step, user_id, dst),
    ranked AS (
        SELECT user_id, node, score,
            row_number() OVER (PARTITION BY user_id ORDER BY {ROUNDED_SCORE_ORDER}, node) AS rank
        FROM walk WHERE step = 2)"""

SAVED_LISTS = rf"""saved AS (
    SELECT file_name, name.split_name, name.algo, try_cast(name.k AS INT) AS k,
        if(starts_with(line, '##'), [], {SPACE_TOKENS}) AS t
    FROM (
        SELECT *, regexp_extract(file_name, '^([^/]+)/([^/]+)_result_([1-9][0-9]{{0,8}})\.txt$',
            ['split_name', 'algo', 'k']) AS name
        FROM saved_list_lines)
    WHERE name.k <> '')"""


def evaluation_grid_parts(variant_col: str, variants_sql: str) -> tuple[str, ...]:
    """Build the CTEs and ``SELECT`` that evaluate ``recs`` per split and variant at k = 1, 2, 5."""
    return (
        GROUND_TRUTH,
        TARGETS,
        LABELED_RECS,
        f"""totals AS (
            SELECT split_name, {variant_col}, k, test_total, count(*) FILTER (rank <= k) AS pred_total,
                count(*) FILTER (rank <= k AND is_hit) AS hits
            FROM (SELECT split_name, count(friend_id) AS test_total FROM truth GROUP BY ALL)
            CROSS JOIN ({variants_sql}) v({variant_col}) CROSS JOIN (SELECT unnest([1, 2, 5]) AS k)
            LEFT JOIN marked USING (split_name, {variant_col}) GROUP BY ALL)""",
        f"SELECT *, {METRIC_PERCENTAGES} FROM totals",
    )
