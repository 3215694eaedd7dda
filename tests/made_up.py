"""Small test tables that cover edge cases. All ids, events and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise, permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from followgraph.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MIN_ID, MAX_ID = -(2**63), 2**63 - 1
BOUNDARY_IDS = [
    MIN_ID,
    -7,
    -1,
    0,
    29_999,
    30_000,
    62_499,
    62_500,
    100_000,
    2**31,
    2**53,
    2**53 + 1,
    MAX_ID,
]

IRREGULAR_EDGE_LINES = [
    "\N{BYTE ORDER MARK}1,2",
    "",
    " \t ",
    "\t+1,002 ",
    "-0,00000000000000000000000003",
    "1,2,9",
    "2,3,",
    "3,1,a\N{LINE SEPARATOR}b",
    "src,dst",
    "1",
    "1,",
    ",2",
    "1, 2",
    "1 ,2",
    "1.0,2",
    "1e3,2",
    "--1,2",
    '"1","2"',
    "1,2 2,3",
    "1,2\f2,3",
    "1,2\v",
    "1,2\N{NO-BREAK SPACE}",
    "1,2\N{LINE SEPARATOR}",
    "\N{FULLWIDTH DIGIT ONE},2",
    "9223372036854775808,1",
    "3000000000,-9223372036854775809",
]
IRREGULAR_PATH_LINES = [
    "",
    " 2HopPaths\t01,+2,3\t",
    "1,1,1",
    "1,2",
    "1,2,",
    "1,2,3,4",
    "2hoppaths\t1,2,3",
    "2HopPaths 1,2,3",
    "2HopPaths\t\t1,2,3",
    "2HopPaths\t2HopPaths\t1,2,3",
    "1,99999999999999999999,3",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return data_dir


def make_cycle_edges(ids):
    return list(pairwise([*ids, ids[0]]))


def make_edge_case_graph(rng: random.Random) -> list[tuple]:
    """Build a random graph with three two-way hubs, cliques, cycles, chains, self-loops and a heavily duplicated edge."""
    accounts = [*range(4, 70), *range(29_000, 120_000, 3001), *BOUNDARY_IDS]
    edges = [(rng.choice(accounts), rng.choice(accounts)) for _ in range(420)]
    for hub, degree in ((1, 90), (2, 50), (3, 40)):
        edges += [(follower, hub) for follower in rng.sample(accounts, degree)]
        edges += [(hub, followee) for followee in rng.sample(accounts, degree)]
    edges += [
        *permutations([1, 2, 3], 2),
        *permutations(range(200, 205), 2),
        *permutations([MIN_ID, 0, 5, MAX_ID], 2),
    ]
    edges += (
        make_cycle_edges(range(300, 307))
        + make_cycle_edges(range(310, 313))
        + [(306, 308), (308, 310), (5, 300)]
    )
    edges += [
        *pairwise([6, *range(400, 411)]),
        *pairwise([*range(500, 505), 7]),
        (600, 601),
    ]
    edges += [
        (1, 1),
        (1, 1),
        (200, 200),
        (700, 700),
        *rng.choices(edges, k=60),
        *[(8, 2)] * 500,
    ]
    rng.shuffle(edges)
    return edges


def make_deep_graph(length: int = 100) -> list[tuple]:
    """Build long chains into and out of a clique, linked cycles, a mutual-follow chain and many random components."""
    rng = random.Random(3)
    ids = rng.sample(range(100, 10**6), 9 * length)
    first_cycle, second_cycle, mutual_chain, *_ = (
        ids[start : start + length] for start in range(0, len(ids), length)
    )
    out_chain = sorted(ids[3 * length : 6 * length])
    in_chain = ids[6 * length :]
    edges = [
        *permutations(range(20), 2),
        *pairwise([0, *out_chain]),
        *pairwise([*in_chain, 1]),
    ]
    edges += [
        *make_cycle_edges(first_cycle),
        *make_cycle_edges(second_cycle),
        (first_cycle[0], second_cycle[0]),
    ]
    edges += [*pairwise(mutual_chain), *pairwise(reversed(mutual_chain))]
    for start in range(-6000, 0, 20):
        component = range(start, start + rng.randint(3, 15))
        edges += [
            tuple(rng.sample(component, 2))
            for _ in range(rng.randint(len(component), 4 * len(component)))
        ]
    return edges


def make_skewed_graph() -> list[tuple]:
    """Build a random graph in which four hubs follow, and are followed by, overlapping halves of all accounts."""
    rng = random.Random(11)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(700)]
    for hub in range(4):
        edges += [(follower, hub) for follower in rng.sample(range(200), 100)]
        edges += [(hub, followee) for followee in rng.sample(range(200), 100)]
    return edges


def make_edge_case_events(rng: random.Random, edges: list[tuple]) -> list[tuple]:
    """Generate events with tied or boundary timestamps, duplicates, early and late arrivals, and null fields."""
    accounts = [*range(1, 25), MIN_ID, MAX_ID, 900, 901]
    delays = [
        MICROSECOND,
        HOUR / 60,
        HOUR,
        DAY,
        DAY + MICROSECOND,
        3 * DAY,
        -HOUR,
        -3 * DAY,
    ]
    rows = []
    for _ in range(900):
        src, dst = rng.choice(
            [rng.choice(edges), (rng.choice(accounts), 1), rng.choices(accounts, k=2)]
        )
        event_time = (
            START_TIME + DAY * rng.randrange(7) + HOUR / 2 * rng.randrange(-3, 4)
        )
        event_time += MICROSECOND * rng.randrange(2)
        event_type = rng.choices(
            ["follow", "unfollow", "mute", "Follow"], [14, 4, 1, 1]
        )[0]
        fields = [
            None if rng.random() < 0.02 else value
            for value in (src, dst, event_type, event_time)
        ]
        rows.append((*fields, event_time + rng.choice(delays)))
    # Clock skew: two producers whose clocks are a year ahead, one at each end of the log.
    rows += [
        (900, 901, "follow", START_TIME + 365 * DAY, START_TIME),
        (901, 4, "follow", START_TIME + 365 * DAY, START_TIME + 9 * DAY),
    ]
    events = [
        (event_id, *row)
        for event_id, row in zip(rng.sample(range(-500, 5000), len(rows)), rows)
    ]
    return events + rng.choices(events, k=80)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    edges = make_edge_case_graph(rng)
    edge_lines = [f"{src},{dst}" for src, dst in edges]
    token_lines = [
        rng.choice(" \t\f").join(rng.sample(edge_lines + IRREGULAR_EDGE_LINES, 8))
        for _ in range(120)
    ]
    token_rows = [("a.txt", text) for text in IRREGULAR_EDGE_LINES] + [
        ("A.txt", text) for text in token_lines
    ]
    paths = [
        f"{x},{y},{z}"
        for x, y in edges[:150]
        for middle, z in edges[:400]
        if y == middle
    ]
    path_rows = [("plain", text) for text in paths] + [
        ("labelled", f"2HopPaths\t{text}") for text in paths[:50]
    ]
    path_rows += [("odd", text) for text in IRREGULAR_PATH_LINES] + [
        ("broken", "x"),
        ("blank", " "),
    ]
    labels = [
        (account, int(account >= 200)) for account in (*range(4, 30), *range(200, 205))
    ]
    caps = [MIN_ID, 0, 3, 40, 70, 71, 30_000, 30_000, None, 62_500, 2**53 + 1, MAX_ID]
    return {
        "follow_edges": [*edges, (None, 1), (800, None), (None, None)],
        "follow_events": make_edge_case_events(rng, edges),
        "edge_lines": list(enumerate(IRREGULAR_EDGE_LINES + edge_lines[200:])),
        "edge_token_lines": [
            (n, *line)
            for n, line in enumerate([*token_rows, ("_clean", "1,2"), ("blank", "")])
        ],
        "path_lines": [(n, *line) for n, line in enumerate(path_rows)],
        "account_labels": [*labels, (30, None), (35, 2), (995, 0)],
        "cap_candidates": [(cap,) for cap in caps],
    }


def make_edgeless_tables() -> dict[str, list[tuple]]:
    return {
        "follow_edges": [(None, 1)],
        "account_labels": [(5, 1)],
        "cap_candidates": [(10,), (None,)],
    }
