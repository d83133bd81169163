"""Generate a small synthetic dataset of the standard tables, covering edge cases."""

import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from acquaint.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NAN, INFINITY = float("nan"), float("inf")
BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

USERS = [-(2**63), -5, 0, 1183, 3640, 2**63 - 1, *range(1, 31)]
HUBS = [2, 2**40, 50, 51, 52, 53]
SAME_NEIGHBOR_USERS = range(60, 70)
CHAIN = [7, *range(100, 107)]
UNKNOWN_USER_ID = 999
SPLITS = ["split1", "split2", "../São Tomé+*", ""]
MODELS = ["near", "Near", "_a/b c%", ""]

# Deliberately corrupted edge lines.
IRREGULAR_EDGE_LINES = [
    *[
        "",
        " ",
        "\t",
        "9",
        "9 ",
        "1,2",
        "2.0 3",
        "a b",
        "A b",
        "gäst 1",
        "\U0001f600 1",
        "～ 1",
    ],
    *[
        "1  4",
        " 1 6",
        "  1 6",
        "1\t5",
        "\t \t",
        "1\x0b5\x0c6",
        "1 5",
        "1 5 ",
        "1 5\x85",
    ],
    *["007 8", "+7 -0", "1 3 9", "1 7 ", "١ 2", "1 9223372036854775808", "- 1", "1 2x"],
    *["0" * 30 + "1 2", "1 " + "2 " * 3000, "1183 1183", "\U0001f600 2", "～ 2"],
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each standard table as Parquet, empty if no rows are given; return the directory."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            (field, ARROW_TYPES[type_name]) for field, type_name in fields
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, ties, hubs and boundary values."""
    rng = random.Random(seed)
    arcs = _arcs(rng)
    heldout_links = [
        (
            rng.choice([*USERS[:12], 50, 200, UNKNOWN_USER_ID, None]),
            rng.choice([*USERS, None]),
            split,
        )
        for split in SPLITS
        for _ in range(25)
    ] + [(None, 1, "no targets"), (4, None, "no friends")]
    events = _generate_link_events(rng, arcs)
    return {
        "edges": [(*arc, _random_weight(rng), _random_added_at(rng)) for arc in arcs],
        "edge_lines": _generate_edge_lines(rng, arcs),
        "heldout_links": heldout_links + heldout_links[:9],
        "heldout_lines": [
            (split, line) for split in SPLITS for line in _generate_list_lines(rng)
        ]
        + [("blank", "  "), ("alone", "4")],
        "saved_list_lines": _generate_saved_list_lines(rng),
        "candidate_scores": _generate_scores(rng),
        "link_events": events,
        "rec_requests": _generate_requests(rng),
        "suggestions": _generate_suggestions(rng, events),
        "target_users": [
            (user,)
            for user in [*USERS[:14], 0, None, UNKNOWN_USER_ID, 50, 106, 200, 300]
        ],
        "run_settings": [
            (1, None, "split1", None, None, 5),
            (2, "PPR", "split1", 0.5, 2, 100),
            (3, "ppr", SPLITS[2], 7.0, -1, 1),
            (-4, "PPR", "", 1.0, 1, 2),
            (5, "PPR", "split2", 0.5, 2, 3),
            (6, "PPR", "split1", NAN, 2, 5),
            (7, "PPR", "split1", 0.2, None, 5),
            (8, "CF", "no targets", 0.2, 2, 5),
            (9, "CF", None, 0.2, 2, 5),
            (10, "CF", "split1", 0.2, 2, 0),
            (11, "CF", "no friends", 0.2, 2, 2**31 - 1),
        ],
    }


def _arcs(rng: random.Random) -> list[tuple]:
    pairs = [(rng.choice(USERS), rng.choice(USERS)) for _ in range(60)]
    pairs += [
        (user, hub) for hub in HUBS for user in USERS + HUBS if rng.random() < 0.6
    ]
    pairs += [(user, hub) for user in SAME_NEIGHBOR_USERS for hub in HUBS]
    reciprocal = [pair for pair in pairs if rng.random() < 0.7] + [
        *pairwise(CHAIN),
        (200, 201),
    ]
    arcs = pairs + reciprocal + [(dst, src) for src, dst in reciprocal]
    arcs += [
        (1, 300),
        (3640, 300),
        (301, 1),
        (302, 302),
        (None, 303),
        (3, None),
        (None, None),
    ] * 2
    rng.shuffle(arcs)
    return arcs


def _random_weight(rng: random.Random) -> float | None:
    return rng.choice([0.5, 1.0, 2.25, 3.0, 40.0, None, 0.0, -1.0, NAN, INFINITY])


def _random_added_at(rng: random.Random) -> datetime | None:
    month = datetime(2024, rng.choice([1, 1, 1, 4, 7, 10]), 1, tzinfo=timezone.utc)
    return rng.choice(
        [None, month, month - timedelta(microseconds=1), month + timedelta(days=92)]
    )


def _generate_edge_lines(rng: random.Random, arcs: list[tuple]) -> list[tuple]:
    lines = [f"{src} {dst}" for src, dst in arcs] + IRREGULAR_EDGE_LINES
    return [
        (rng.choice(["a.txt", "_b c+%.txt", "x/ü:.gz", ""]), line) for line in lines
    ]


def _generate_list_lines(rng: random.Random) -> list[str]:
    ids = [*map(str, USERS[:12]), "007", "gäst", ""]
    lines = [" ".join(rng.choices(ids, k=rng.randint(1, 6))) for _ in range(14)]
    return [
        *lines,
        lines[0],
        lines[1] + "  ",
        "",
        " ",
        "1 2 3",
        "1 2",
        str(UNKNOWN_USER_ID),
    ]


def _generate_saved_list_lines(rng: random.Random) -> list[tuple]:
    files = [f"split1/cf_result_{k}.txt" for k in (1, 2, 10, 0, "05", 1234567890)]
    files += [
        "split2/a_result_1_result_3.txt",
        "other/ü +_result_999999999.txt",
        "notes.txt",
    ]
    files += [
        "a/b/c_result_1.txt",
        "/c_result_1.txt",
        "split1/_result_1.txt",
        "split1/x_result_1",
    ]
    rows = [
        (file, line)
        for file in files
        for line in [*_generate_list_lines(rng), "## Evaluation: 1 2"]
    ]
    return [
        *rows,
        ("split2/empty_result_5.txt", "##"),
        ("split2/empty_result_1.txt", " ## 1"),
    ]


def _generate_scores(rng: random.Random) -> list[tuple]:
    values = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        -0.0,
        -2.5,
        1e-7,
        0.5,
        0.5,
        3.0,
        1e12,
    ]
    users = [*USERS[:10], None]
    candidates = [*USERS, *HUBS, 300, UNKNOWN_USER_ID, None]
    rows = [
        (
            rng.choice(users),
            rng.choice(candidates),
            rng.choice(MODELS),
            rng.choice(values),
        )
        for _ in range(500)
    ]
    return [
        *rows,
        *rows[:20],
        (1, 2, "unusable", NAN),
        (UNKNOWN_USER_ID + 1, 2, "aloof", 1.0),
    ]


def _generate_link_events(rng: random.Random, arcs: list[tuple]) -> list[tuple]:
    event_arcs = arcs[:60] + [
        (rng.choice(USERS[:6]), rng.choice(USERS[:6])) for _ in range(40)
    ]
    event_arcs += [(1, dst) for dst in range(400, 430)]
    events = []
    for event_id in rng.sample(range(-200, 200), 400):
        start = rng.choice(
            [BASE_TIME, BASE_TIME, datetime(1969, 12, 31, 22, tzinfo=timezone.utc)]
        )
        timestamp = start + timedelta(
            minutes=30 * rng.randint(0, 6), microseconds=-rng.randint(0, 1)
        )
        arrival_time = timestamp + timedelta(
            hours=rng.choice([0, 1, 90]), microseconds=rng.randint(0, 1)
        )
        event_type = rng.choice(["add"] * 8 + ["remove"] * 4 + ["ADD", "mute", None])
        event_time = None if rng.random() < 0.05 else timestamp
        events.append(
            (event_id, *rng.choice(event_arcs), event_type, event_time, arrival_time)
        )
    burst = [(1000 + dst, 9, dst, "add", BASE_TIME, BASE_TIME) for dst in range(10)]
    return events + burst + events[:40]


def _generate_requests(rng: random.Random) -> list[tuple]:
    lengths = [None, -1, 0, 1, 3, 64, 65, 2**31 - 1]
    rows = [
        (
            request_id,
            rng.choice([*USERS, *HUBS, UNKNOWN_USER_ID, None]),
            rng.choice(lengths),
            None,
            BASE_TIME,
        )
        for request_id in range(60)
    ]
    return rows + rows[:9]


def _generate_suggestions(rng: random.Random, events: list[tuple]) -> list[tuple]:
    rows = []
    for suggestion_id, (_, src, dst, _, event_time, _) in enumerate(events[:150]):
        lead_time = timedelta(
            hours=rng.choice([0, 5, 24, -600]), microseconds=rng.randint(-1, 1)
        )
        rows.append(
            (
                suggestion_id,
                src,
                dst,
                (event_time or BASE_TIME) - lead_time,
                rng.choice([True, False, None]),
            )
        )
    return rows
