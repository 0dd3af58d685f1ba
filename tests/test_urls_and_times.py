import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlprep.functions import paths, times, urls
from crawlprep.operators.columns import fetch_time
from crawlprep.plans import steps, steps_sql
from tests.helpers import (
    assert_same_result,
    make_fetch,
    create_fetches_df,
    create_df,
    run_duckdb_query,
    collect_tuples,
)

# (URL, expected domain, whether fallback parsing is needed). URLs and credentials are synthetic.
URL_CASES = [
    ("https://Example.COM/page", "example.com", False),
    ("example.org/path", "example.org", False),
    ("http://sub.domain.net", "sub.domain.net", False),
    ("https://u:p@a.example:8080/p", "a.example", False),
    ("a.example?q=1", "a.example", False),
    ("ftp://a.example/p", "a.example", False),
    ("https://www.a.example./", "www.a.example.", False),
    ("http://[::1]:80/", "[::1]", False),
    ("http://10.0.0.1/é", "10.0.0.1", False),
    ("https://a.example:8080/a b", "a.example:8080", True),
    ("https://a.example/%zz", "a.example", True),
    ("https://a_b.example/p", "a_b.example", True),
    ("https://BÜCHER.example/p", "bücher.example", True),
    ("a.example/r?u=http://b.example", "a.example", True),
    ("HTTPS://a.example/a b", "https:", True),
    (" https://a.example/p", "https:", True),
    ("//a.example/p", "", True),
    ("", "", True),
    (None, None, None),
]

TIMESTAMP_CASES = [
    ("2025-03-04T14:00:00.123456", datetime(2025, 3, 4, 14, 0, 0, 123456)),
    ("2025-03-04T14:00:00.123456789Z", datetime(2025, 3, 4, 14, 0, 0, 123456)),
    (" 2025-3-4 1:2:3\n", datetime(2025, 3, 4, 1, 2, 3)),
    ("2025-03-04T23:30:00-05:00", datetime(2025, 3, 5, 4, 30)),
    ("2025-03-04T00:30:00+18:00", datetime(2025, 3, 3, 6, 30)),
    ("2025-03-09T02:30", datetime(2025, 3, 9, 2, 30)),
    ("2025-11-02T01:30:00", datetime(2025, 11, 2, 1, 30)),
    ("2025-03-04T23", datetime(2025, 3, 4, 23)),
    ("2025-03", datetime(2025, 3, 1)),
    ("2025", datetime(2025, 1, 1)),
    ("1969-12-31T23:59:59.5", datetime(1969, 12, 31, 23, 59, 59, 500000)),
    ("2025-03-04T00:30:00+18:01", None),
    ("2025-03-04T24:00:00", None),
    ("2025-03-04T10:30Z", None),
    ("2025-02-30", None),
    ("04/03/2025", None),
    ("1741096800", None),
    ("12:30:00", None),
    ("today", None),
    ("", None),
    (None, None),
]

# Synthetic URLs and timestamps are built by picking one valid or invalid value per component.
URL_PARTS = [
    [
        "",
        "https://",
        "HTTP://",
        "ftp://",
        "//",
        "://",
        "a+b://",
        "1a://",
        " http://",
        "http:///",
    ],
    ["", "", "u@", "u:p@", "ü@", "a@b@"],
    [
        "a.example",
        "A.EXAMPLE.",
        "1a",
        "a.1b",
        "1.2.3.4",
        "1.2.3.256",
        "a_b.c",
        "é.c",
        "[::1]",
    ],
    ["", "", ":80", ":", ":x"],
    ["", "/", "/p/é", "/a b", "/%41", "/%4", "/[x]", "/a|b", "/\xa0", "/\U0001f600"],
    ["", "?q=[1]", "?u=http://b.c", "?a?b"],
    ["", "#f", "#a#b"],
]
TIMESTAMP_PARTS = [
    ["2025", " 1970", "\t0999", "25"],
    ["-2", "-03", "-12", "-13", "-"],
    ["-1", "-09", "-28", "-30", "-32"],
    ["T0", "T09", " 23", "T24", "t1", "T"],
    [":0", ":59", ":60"],
    [":7", ":00", ":59", ":60"],
    ["", ".5", ".1234567891"],
    ["", "Z", "-05:00", "+18:00", "+18:01", "x"],
]


def test_extracts_domains_from_known_urls(spark):
    df = create_df(spark, [example[:1] for example in URL_CASES], "url string")
    assert (
        collect_tuples(df.select("url", urls.domain(), urls.is_missing_host()))
        == URL_CASES
    )


def test_extracts_first_path_segment(spark):
    rows = [
        ("https://a.example/news/1",),
        ("a.example/go?x=/y",),
        ("https://a.example",),
    ]
    segments_df = create_df(spark, rows, "url string").select(urls.first_path_segment())
    assert collect_tuples(segments_df) == [("news",), ("go",), ("",)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = create_df(spark, [example[:1] for example in TIMESTAMP_CASES], "v string")
    parsed_ts = times.parse_iso_time("v")
    round_trip_ts = times.parse_iso_time(times.format_iso_time(parsed_ts))
    parsed_df = df.select(
        parsed_ts.alias("at"), times.utc_date(parsed_ts), round_trip_ts.alias("again")
    )
    assert collect_tuples(parsed_df) == [
        (ts, ts and ts.date(), ts) for _, ts in TIMESTAMP_CASES
    ]


@pytest.mark.parametrize(
    "kind, values, wanted",
    [
        (
            "bigint",
            [0, -1, 2**62, None],
            [date(1970, 1, 1), date(1969, 12, 31), None, None],
        ),
        ("double", [86_400.5, float("nan")], [date(1970, 1, 2), None]),
        ("timestamp", [datetime(2025, 3, 4, 23, 59)], [date(2025, 3, 4)]),
        ("timestamp_ntz", [datetime(2025, 3, 4, 23, 59)], [date(2025, 3, 4)]),
        ("date", [date(2025, 3, 4)], [date(2025, 3, 4)]),
    ],
)
def test_fetch_time_supports_non_string_types(spark, kind, values, wanted):
    df = create_df(spark, [(value,) for value in values], f"fetch_timestamp {kind}")
    assert collect_tuples(df.select(times.utc_date(fetch_time(df)))) == [
        (day,) for day in wanted
    ]


def test_seconds_between_rounds_down(spark):
    noon = datetime(2025, 3, 4, 12)
    df = create_df(
        spark, [(noon, noon.replace(microsecond=1))], "a timestamp, b timestamp"
    )
    durations_df = df.select(
        times.seconds_between("a", "b"), times.seconds_between("b", "a")
    )
    assert collect_tuples(durations_df) == [(0, -1)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text("0129-+:TZ ./%[]@#?aé\n", max_size=25), min_size=100, max_size=100)
)
def test_parsers_do_not_raise_on_arbitrary_text(spark, values):
    df = create_df(spark, [(value,) for value in values], "v string")
    parsed_df = df.select(urls.domain("v"), F.unix_micros(times.parse_iso_time("v")))
    assert all(domain is not None for domain, _ in collect_tuples(parsed_df))


def test_parsers_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)

    def build_random_string(parts: list[list[str]]) -> str:
        return "".join(map(rng.choice, parts))

    rows = [
        make_fetch(
            url=build_random_string(URL_PARTS),
            time=build_random_string(TIMESTAMP_PARTS[: rng.randint(1, 12)])
            + rng.choice(["", "", " ", "\r\n"]),
        )
        for _ in range(20_000)
    ]
    pq.write_table(
        create_fetches_df(spark, *rows).toArrow(), tmp_path / "fetches.parquet"
    )
    input_dir = str(tmp_path)
    for plan, sql in (
        (steps.extract_domain, steps_sql.DOMAINS),
        (steps.parse_fetch_time, steps_sql.FETCH_TIMES),
    ):
        assert_same_result(
            plan(spark, input_dir).toArrow(), run_duckdb_query(input_dir, sql)
        )


def test_extracts_path_components(spark):
    df = create_df(spark, [("/a/b/part-0",), ("part-1",), ("/x",)], "p string")
    components_df = df.select(
        paths.base_name("p"),
        paths.parent("p"),
        paths.self_and_ancestors(paths.parent("p")),
    )
    assert collect_tuples(components_df) == [
        ("part-0", "/a/b", ("", "/a", "/a/b")),
        ("part-1", "", ("",)),
        ("x", "", ("",)),
    ]
