"""Small tables full of odd rows. All of it, corrupt bytes included, is made up for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymark.sources.tables import SCHEMAS, table_path

BOM = b"\xef\xbb\xbf"
NAN, INF = float("nan"), float("inf")
# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
DST_START_DAY = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "...",
    "null",
    "ve ve ve ve",
    "ki,  ve! ki\tve",
    "ends with ki",
    "\ufeffve \ufeff",
    "stray return\r",
    "two\nlines\r\nthree",
    "a: 1 b:",
    "caf\xe9 cafe\u0301 CAF\xc9",
    "Straße STRASSE İz ΟΔΟΣ οδος",
    "no\xa0break zero\u200bwidth next\x85line para\u2028graph form\x0cfeed",
    "云计算 课程 𐐀𐐨 😀 ３.14 don't snake_case",
    "x" * 5000,
    "ve ki " * 1500,
]

EDGE_CASE_CONTENTS = [
    b"",
    BOM,
    BOM + b"\n",
    BOM + BOM + b"ve\r",
    b"\n\n\r\n\r",
    b"ve\r\r\nki",
    b"ki \xff ve \xfe  \xe2\x82 \xed\xa0\x80 \xf0\x9f\x98",
    b"a\xc3",
    b"\x00nul\x00",
    "form\x0cfeed\x85\u2028 \ufeffinner 𐐀\ufffd\n".encode(),
]


def write_table(path: Path | str, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to a data directory; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables, covering nulls, duplicates, boundary values, unmatched ids and hot keys."""
    rng = random.Random(7)
    return {
        "archived_lines": _make_archived_lines(),
        "documents": [
            (-i, text, "qaa", None) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "events": [
            (
                i // 2,
                rng.choice([None, 1, 1, 1, -i]),
                rng.choice([None, "purchase", "Purchase"]),
            )
            for i in range(200)
        ],
        "feed_lines": _make_feed_lines(rng),
        "file_changes": _make_file_changes(),
        "text_files": _make_text_files(rng),
        "text_sources": [
            (1, "hot", "qaa", "forum", 1.0),
            (2, "never sampled", "qaa", "manuals", 0.0),
            (3, "undeclared", None, None, None),
            (4, "half", "qab", "forum", 0.5),
            (5, "wordless", "qac", "tickets", 1.0),
            (6, "silent", "qad", "notices", 0.2),
        ],
        "trial_points": _make_trial_points(rng),
        "trial_runs": [
            (1, DST_START_DAY, None, None),
            (2, DST_START_DAY, 2.0, 1.5),
            (3, DST_START_DAY, 0.5, None),
            (4, DST_START_DAY, 1.0, 1.0),
            (5, DST_START_DAY, 1.0, 1.0),
            (6, DST_START_DAY, 1.0, 1.25),
        ],
        "word_lists": [
            *(("stop", term) for term in ["ve", "ve", None, "", " ki", "w1", "W2"]),
            *(
                ("watch", term)
                for term in ["ki", "ki", "ve", "w3", "w3 ", "a b", "", None, "no"]
            ),
            *(
                ("phrase", term)
                for term in ["ve ve", "ve, ve", "ki", "ki ve", "ki ve ki ve ki"]
            ),
            *(
                ("phrase", term)
                for term in ["w0 w0", "w0 w0", "...", "", None, "never seen"]
            ),
            ("other", "w0"),
        ],
    }


def _random_text(rng: random.Random) -> str:
    return " ".join(
        f"w{int(rng.paretovariate(0.7)) - 1}" for _ in range(rng.randint(1, 12))
    )


def _make_feed_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for text in [*EDGE_CASE_TEXTS * 3, *(_random_text(rng) for _ in range(700))]:
        day = DST_START_DAY + timedelta(days=rng.choice([-9, -2, -1, 0]))
        written_at = day + timedelta(minutes=rng.randrange(300))
        delay = rng.choice([-60, 0, 1, 1, 7200, 7200.000001, 200_000])
        received_at = written_at + timedelta(seconds=delay)
        written_at = None if rng.random() < 0.03 else written_at
        lines.append(
            (rng.choice([1, 1, 1, 2, 3, 4, 99, None]), written_at, received_at, text)
        )
    for days, source_id, text in [(-5, 5, "?!"), (-4, 1, "w0 " * 9), (3, 5, None)]:
        lines.append((source_id, *[DST_START_DAY + timedelta(days=days)] * 2, text))
    rows = [(3 * i - 50, *line) for i, line in enumerate(lines)]
    hot_key_row = (2**62, 1, DST_START_DAY, DST_START_DAY, "ki ve ve ve w3")
    rows += [*rng.sample(rows, 40), *[hot_key_row] * 400]
    rng.shuffle(rows)
    return rows


def _make_text_files(rng: random.Random) -> list[tuple]:
    folders = [
        "inbox",
        "Inbox",
        "a/b",
        "term=2",
        "100% done",
        "草稿",
        "",
        " ",
        "..",
        "007",
        "7",
    ]
    contents = [
        *EDGE_CASE_CONTENTS * 2,
        *(_random_text(rng).encode() for _ in range(20)),
    ]
    files = [(folders[i % len(folders)], content) for i, content in enumerate(contents)]
    files.append(("wordless", b"?"))
    return [
        (file_id, folder, "_same.gz", DST_START_DAY, content)
        for file_id, (folder, content) in enumerate(files, start=-3)
    ]


def _make_file_changes() -> list[tuple]:
    early = DST_START_DAY
    late = DST_START_DAY + timedelta(hours=2, minutes=30)
    changes = [
        (20, late, "put", b"later time wins"),
        (20, early, "put", b"higher id loses"),
        (21, early, "put", b"same second"),
        (21, early, "delete", b"deleted content"),
        (22, early, "delete", None),
        (22, late, "put", BOM + b"back\xffagain"),
        (23, early, "put", None),
        (24, early, "put", b"survives unknown type"),
        (24, late, "rename", b"ignored"),
        (500, early, "put", b"new file"),
        (501, early, "delete", None),
        (5, early, "delete", None),
        (15, early, "delete", None),
    ]
    rows = [(i, *change) for i, change in enumerate(changes)]
    return rows + rows[:1] * 10


def _make_archived_lines() -> list[tuple]:
    valid = [
        "a: 1",
        "a: 007",
        "A: 2",
        ": 3",
        "a:: 4",
        "a: 1b: 5",
        " a : 0",
        "big: " + "9" * 18,
    ]
    valid += ["next\x85line\u2028: 6", "\ufeffa: 8"]
    malformed = [
        None,
        "",
        " ",
        "a",
        "a:1",
        "a: ",
        "a:  1",
        "a: -1",
        "a: +1",
        "a: 1.0",
        "a: 1,000",
    ]
    malformed += [
        "a: ７",
        "a: 1 ",
        "a: 1\n",
        "a: 1\r",
        "a\n: 1",
        "a: 1\x85",
        "a: " + "1" * 19,
    ]
    overflowing = ["huge: " + "9" * 18] * 10
    listings = {
        1: valid + malformed,
        2: ["a: 5000000000", "b: 1"],
        3: malformed,
        4: overflowing,
    }
    rows = [
        (key, i + 1, line)
        for key, lines in listings.items()
        for i, line in enumerate(lines)
    ]
    return rows + rows[:1] * 30 + rows[10:12]


def _make_trial_points(rng: random.Random) -> list[tuple]:
    coords = [
        None,
        NAN,
        INF,
        -INF,
        1e200,
        -1.0,
        1.0,
        -0.5,
        0.5,
        0.0,
        -0.0,
        0.25,
        1.5,
        -2.0,
        1e-200,
    ]
    points = [(rng.choice([1, 2, 3, 77]), x, y) for x in coords for y in coords]
    points += [(1, rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(300)]
    points += [(2, rng.uniform(0, 2), rng.uniform(-2, 2)) for _ in range(100)]
    points += [
        (1, 0.6, 0.8),
        (1, 3 / 32, 4 / 32),
        (4, None, 0.0),
        (6, 0.9, 0.9),
        (6, 0.9, 0.8),
    ]
    rows = [
        (i, run_id, DST_START_DAY + timedelta(minutes=50 * rng.randrange(5)), x, y)
        for i, (run_id, x, y) in enumerate(points)
    ]
    rows += [*rng.sample(rows, 60), *rows[300:301] * 300]
    rng.shuffle(rows)
    return rows
