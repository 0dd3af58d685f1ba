"""Generate a small synthetic dataset full of edge cases that are rare in real crawls.

Values are sampled from short lists, so ties, exact duplicates and boundary values are common.
One hot URL accounts for a third of the fetches.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crawlprep.schema import STANDARD_COLUMNS

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
IDS = [
    None,
    "",
    " ",
    "\t",
    "A",
    "a",
    " a",
    "～",
    "\U0001f600",
    *(f"d{i}" for i in range(150)),
]
URLS = [
    None,
    "",
    "  ",
    "//no-host/x",
    "HTTPS://Upper.example/a b",
    "https://～.example/",
    "https://\U0001f600.example/",
    *(f"https://h{i % 14}.example/p/{i}" for i in range(90)),
]
HOT_URL = "https://hot.example/"
PAGES = [
    None,
    "",
    " ",
    "\n",
    "<br>",
    "<p>A</p>",
    "<b>A</b>",
    "<p>B</p>",
    "a<b",
    "x" * 64,
    "é" * 63,
]
TEXTS = [None, None, "", "\t", "<i>plain</i>", " two\r\nlines "]
STATUSES = [200] * 9 + [None, 0, 204, 301, 308, 304, 404, 429, 500, 503, 599, 600]
DAYS = [
    datetime(2025, 3, day) for day in (1, 2, 9, 10, 14, 15, 16, 17, 23, 26, 28, 29, 31)
]
MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 90, 720)]
TIME_OFFSETS += [MICROSECOND, -MICROSECOND, timedelta(minutes=120) + MICROSECOND]
DELIVERY_LAGS = [timedelta(0), -MICROSECOND, timedelta(days=1), timedelta(days=9)]
DELIVERY_LAGS += [timedelta(days=1) + MICROSECOND, timedelta(days=1, seconds=1)]
UNUSUAL_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-03",
    "1970-01-01",
    "2035-01-01T00:00:00Z",
]
EXTRA_KEYS = [
    {"headers": {"url": 1}},
    {"headers": {"etag": "007", "vary": ["b", None, "a"]}, "attempt": 3},
    {"headers": {"vary": []}, "attempt": 2},
    {"headers": None, "attempt": None},
    {"attempt": 2**40},
]

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
COLUMN_TYPES = {
    "delivered_at": UTC_TIMESTAMP,
    "modified_at": UTC_TIMESTAMP,
    "content_length": pa.int32(),
    "revisit_days": pa.int32(),
    "shuffle_partitions": pa.int32(),
    "repartition": pa.int32(),
}


def _generate_fetch(rng: random.Random, statuses=STATUSES) -> dict:
    fetched_at = rng.choice(DAYS) + rng.choice(TIME_OFFSETS)
    timestamps = [
        fetched_at.isoformat(),
        f"{fetched_at}Z",
        f"{(fetched_at - timedelta(hours=5)).isoformat()}-05:00",
    ]
    index = rng.randrange(len(URLS))
    is_hot = rng.random() < 1 / 3
    return {
        "doc_id": (
            IDS[9 if is_hot else index] if rng.random() < 0.85 else rng.choice(IDS)
        ),
        "url": HOT_URL if is_hot else URLS[-index],
        "fetch_timestamp": rng.choice(
            timestamps if rng.random() < 0.9 else UNUSUAL_TIMES
        ),
        "http_status": rng.choice(statuses),
        "content_type": rng.choice(
            [None, "", ";", "text/html", " TEXT/html ; charset=x"]
        ),
        "raw_html": rng.choice(PAGES),
        "raw_text": rng.choice(TEXTS),
        "site_id": rng.choice([None, 1, 1, 1, 2, 3, 4, 99]),
        "redirect_to": rng.choice([*URLS, "https://never.example/"]),
        "delivered_at": (
            fetched_at + rng.choice(DELIVERY_LAGS) if rng.random() < 0.9 else None
        ),
    }


def _generate_crawl(
    rng: random.Random, num_rows: int, columns=None, statuses=STATUSES
) -> list[dict]:
    crawl = [_generate_fetch(rng, statuses) for _ in range(num_rows)]
    crawl += rng.choices(crawl, k=num_rows // 10)
    return [{name: row[name] for name in columns or row} for row in crawl]


def _generate_special_cases(rng: random.Random) -> list[dict]:
    """Generate redirect chains and loops, outages and a spike in one site's invalid pages."""
    redirects = [(f"c{i}", f"c{i + 1}") for i in range(9)] + [
        ("c9", HOT_URL),
        ("self", "self"),
    ]
    redirects += [
        ("l0", "l1"),
        ("l1", "l2"),
        ("l2", "l1"),
        ("dead", "https://never.example/"),
    ]
    cases = [
        {"url": url, "redirect_to": target, "http_status": 302}
        for url, target in redirects
    ]
    for minute, status in enumerate(
        [500, None, 503, 200, 500, 500, 404, 500, 500, 500, None]
    ):
        timestamp = f"2025-03-05T10:{minute:02d}"
        cases.append(
            {"url": "down.example", "fetch_timestamp": timestamp, "http_status": status}
        )
    for day, num_invalid in ((1, 0), (8, 2), (9, 5), (17, 8)):
        page = {"site_id": 5, "http_status": 200, "raw_html": "x", "url": "s5.example"}
        page["fetch_timestamp"] = f"2025-03-{day:02d}"
        cases += [
            {**page, "doc_id": None if i < num_invalid else "d0"} for i in range(8)
        ]
    return [{**_generate_fetch(rng), **case} for case in cases]


def _generate_text_feed(rng: random.Random) -> list[dict]:
    return [
        {
            **row,
            "doc_id": rng.choice([None, 0, -1, 7, 2**62]),
            "fetch_timestamp": rng.choice([None, 0, -1, 1_741_000_000]),
            "http_status": rng.choice(
                ["200", "200", " 200 ", "200 OK", "", None, "404"]
            ),
        }
        for row in _generate_crawl(
            rng, 100, [name for name in STANDARD_COLUMNS if name != "raw_html"]
        )
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    lines = [
        "",
        " \t",
        "{}",
        " { } ",
        "noise",
        "17",
        '{"doc_id": 5, "http_status": "200"}',
    ] * 2
    for row in _generate_crawl(rng, 150, STANDARD_COLUMNS):
        record = {
            name: row[name] for name in rng.sample(list(row), rng.choice([7, 7, 6]))
        }
        line = json.dumps(
            record | EXTRA_KEYS[len(lines) % 5], ensure_ascii=rng.random() < 0.5
        )
        lines.append(
            line if rng.random() < 0.9 else line[: rng.randrange(1, len(line))]
        )
    file_names = ["a.jsonl", "A.jsonl", "", "_hidden", "x=1/y %41+é.jsonl", "007"]
    return [
        {"file_name": rng.choice(file_names), "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _runs(rng: random.Random) -> list[dict]:
    output_paths = [
        "/a/out",
        "/a/out/",
        "/a/out//",
        "/a/out_2",
        "/a",
        "/",
        "/missing",
        "/A/out",
    ]
    runs = [
        {
            "run_id": run_id,
            "mode": rng.choice(["baseline", "tuned", "tuned", "Tuned"]),
            "spark_version": "4.0.0",
            "input_path": f"/in/{rng.randrange(25)}.jsonl",
            "output_path": rng.choice(output_paths),
            "invalid_output_path": rng.choice([None, "/a/rejected"]),
            "input_rows": rng.choice([0, 1, 1_000_000, 2_000_000]),
            "output_rows": rng.randrange(2),
            "invalid_rows": rng.randrange(2),
            "runtime_seconds": rng.choice([0.0, 10.0, 20.0, 40.0, 40.01]),
            "shuffle_partitions": rng.choice([None, 0, 200]),
            "repartition": rng.choice([None, 0, 48]),
            "output_files_count": rng.randrange(9),
            "output_size_bytes": 1,
            "timestamp_utc": f"20250{rng.randint(1, 3)}01T000000Z",
        }
        for run_id in rng.sample(range(1_000), 200)
    ]
    return runs + runs[:20]


def _generate_listing(rng: random.Random) -> list[dict]:
    directories = [
        "",
        "/",
        "/a/out/",
        "/a/out/d=1/",
        "/a/out/_temporary/d=1/",
        "/a/out_2/d=1/",
        "/b/",
    ]
    names = [
        "part-0",
        "part-1",
        "part-2",
        "part-x=1",
        ".part-0.crc",
        "_SUCCESS",
        "d=1",
        "Part-0",
    ]
    entries = [
        {
            "path": directory + name,
            "is_dir": "=" in name and rng.random() < 0.7,
            "size_bytes": rng.choice([0, 5, 2**24 - 1, 2**24, 2**27, 2**27 + 1]),
            "modified_at": rng.choice([None, DAYS[0]]),
        }
        for directory in directories
        for name in names
    ]
    return entries + entries[::5]


def _build_listing_with_orphans() -> list[dict]:
    partitions = [
        "/a/out/fetch_date=1",
        "/a/out/fetch_date=2",
        "/b/fetch_date=3",
        "/b/fetch_date=4",
    ]
    file_sizes = {
        f"{partitions[0]}/part-0": 0,
        f"{partitions[0]}/part-1": 9,
        f"{partitions[1]}/part-0": 0,
        f"{partitions[1]}/_temporary/0/part-1": 9,
        f"{partitions[2]}/notes": 0,
        "/b/.spark-staging-1/fetch_date=3/part-0": 9,
        "/b/not_temporary/part-0": 9,
        "/b/_temporary": 9,
    }
    entries = [(path, True, 0) for path in partitions] + [
        (p, False, size) for p, size in file_sizes.items()
    ]
    columns = "path", "is_dir", "size_bytes", "modified_at"
    return [dict(zip(columns, (*entry, DAYS[i]))) for i, entry in enumerate(entries)]


def _generate_stored_documents(rng: random.Random) -> list[dict]:
    """Generate documents with randomly corrupted columns. Rows on the first day stay valid."""
    corrupt_values = {
        "doc_id": IDS[:4],
        "url": URLS[:7],
        "domain": [None, "HOT.example"],
        "text": [None, "", "\n", "other text"],
        "content_length": [None, 0, 10],
        "content_hash": [None, "0" * 64],
        "is_valid": [None, False],
        "validation_errors": [None, [None], ["text_empty"]],
    }
    rows = []
    for _ in range(400):
        day = rng.choice([None, *DAYS[:4]])
        text = rng.choice(
            ["plain text", "<b>é😀"] + [" a\tb ", "\n", " "] * (day != DAYS[0])
        )
        row = {
            "doc_id": rng.choice(IDS[3:12]),
            "url": HOT_URL,
            "domain": "hot.example",
            "fetch_date": day and day.date(),
            "text": text,
            "content_length": len(text),
            "content_hash": hashlib.sha256(text.encode()).hexdigest(),
            "language_guess": rng.choice([None, "en"]),
            "is_valid": True,
            "validation_errors": [],
        }
        corrupt_columns = rng.sample(
            list(corrupt_values), 0 if day == DAYS[0] else rng.randrange(4)
        )
        rows.append(
            row | {name: rng.choice(corrupt_values[name]) for name in corrupt_columns}
        )
    return rows + rows[::7]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    sites = [
        (1, "A.example ", "news", 3),
        (2, None, None, None),
        (3, "c", "unknown", 0),
    ]
    sites += [(4, "c", "", 14), (6, "never.example", "news", 1)]
    tables = {
        "fetches": _generate_crawl(rng, 900) + _generate_special_cases(rng),
        "refetches": _generate_crawl(rng, 200, STANDARD_COLUMNS[:-1]),
        "head_checks": _generate_crawl(
            rng, 300, STANDARD_COLUMNS[:5], [404, 410, 410, 200, None]
        ),
        "text_fetches": _generate_text_feed(rng),
        "fetch_lines": _generate_lines(rng),
        "sites": [
            dict(zip(("site_id", "host", "category", "revisit_days"), s)) for s in sites
        ],
        "run_log": _runs(rng),
        "output_files": _generate_listing(rng) + _build_listing_with_orphans(),
        "output_snapshot": _generate_listing(rng),
        "stored_documents": _generate_stored_documents(rng),
        "pages": [{"page_id": 1, "url": "u", "html": "h"}],
        "documents": [{"doc_id": 1, "text": "t"}],
    }
    for name, rows in tables.items():
        columns = {
            key: pa.array([row[key] for row in rows], COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
