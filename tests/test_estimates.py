"""Test that sketch estimates and samples stay within their bounds relative to exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crawlprep.plans import reports
from crawlprep.plans.shared_sql import build_statement
from crawlprep.reports import revisits, sketches
from crawlprep.schema import FETCH_SCHEMA
from tests.helpers import (
    collect_multiset,
    make_fetch,
    create_fetches_df,
    create_df,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["larger_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    columns = """doc_id, url, fetch_timestamp, domain, fetch_date, content_hash, content_length,
                 is_ok, is_valid, validation_errors"""
    return collect_dicts(
        run_duckdb_query(
            folder, build_statement(f"SELECT {columns} FROM checked_fetches")
        )
    )


def test_approx_distinct_counts(spark, folder, rows):
    rows_by_period = defaultdict(list)
    for row in rows:
        if row["is_valid"] and (day := row["fetch_date"]):
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ):
                rows_by_period[period].append(row)
    report = collect_tuples(reports.approx_distinct_counts(spark, folder))
    for grain, start, doc_count, *estimates in report:
        period_rows = rows_by_period.pop((grain, start))
        assert doc_count == len(period_rows)
        for estimate, column in zip(estimates, ("url", "content_hash")):
            assert estimate == pytest.approx(
                len({r[column] for r in period_rows}), rel=0.05, abs=2
            )
    assert not rows_by_period


def test_approx_length_quantiles(spark, folder, rows):
    lengths_by_domain = defaultdict(list)
    for row in rows:
        if row["is_valid"]:
            lengths_by_domain[row["domain"]].append(row["content_length"])
    for domain, count, *estimates in collect_tuples(
        reports.approx_length_quantiles(spark, folder)
    ):
        sorted_lengths = sorted(lengths_by_domain.pop(domain))
        assert count == len(sorted_lengths)
        assert estimates == sorted(estimates)
        for estimate, percentile in zip(estimates, (50, 90, 99)):
            min_rank = (percentile - 1) * count // 100
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert estimate in sorted_lengths[max(min_rank - 1, 0) : max_rank]
    assert not lengths_by_domain


def assert_heavy_hitters(report, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {domain: estimate for domain, estimate, _ in report}
    assert {row[2] for row in report} == {total}
    assert {
        domain for domain, count in exact_counts.items() if count >= total / 100
    } <= set(estimates)
    for domain, estimate in estimates.items():
        assert exact_counts[domain] >= total / 200
        assert abs(estimate - exact_counts[domain]) <= math.ceil(total / 400)


def test_approx_heavy_domains(spark, folder, rows):
    exact_counts = Counter(row["domain"] for row in rows if row["url"] is not None)
    assert_heavy_hitters(
        collect_tuples(reports.approx_heavy_domains(spark, folder)), exact_counts
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark, as_if_large):
    bucket = F.col("id") % 1_000
    host = (
        F.when(bucket < 333, "third")
        .when(bucket < 343, "one")
        .when(bucket < 347, "small")
    )
    fetches_df = spark.range(300_000, numPartitions=6).select(
        F.coalesce(host, F.concat(F.lit("tail"), "id")).alias("url")
    )
    assert_heavy_hitters(
        collect_tuples(sketches.estimate_frequent_domains(fetches_df)),
        collect_multiset(fetches_df),
    )


def test_sketches_handle_empty_input(spark):
    assert sketches.estimate_frequent_domains(create_fetches_df(spark)).count() == 0
    assert (
        sketches.distinct_counts(
            sketches.daily_sketches(create_fetches_df(spark))
        ).count()
        == 0
    )


def test_estimates_change_intervals_from_irregular_revisits(spark):
    """Use synthetic sites whose pages change at random, every 2, 8 and 64 days on average."""
    rng, fetches = random.Random(1), []
    for change_interval in (2, 8, 64):
        for page in range(60):
            fetched_at, version = datetime(2025, 1, 1), 0
            for _ in range(10):
                gap_days = rng.uniform(1, 10)
                fetched_at += timedelta(gap_days)
                version += rng.expovariate(1 / change_interval) < gap_days
                fetches.append(
                    make_fetch(
                        str(page),
                        fetched_at.isoformat(),
                        str(version),
                        site_id=change_interval,
                    )
                )
    site_rows = [(2, "a", 7), (8, "b", 7), (64, "c", 7), (9, "never fetched", 7)]
    recommendations_df = revisits.revisit_advice(
        create_df(spark, fetches, f"{FETCH_SCHEMA.toDDL()}, site_id bigint"),
        create_df(spark, site_rows, "site_id bigint, host string, revisit_days int"),
    )
    assert sorted(
        collect_tuples(
            recommendations_df.select("site_id", "revisits", "change_days", "advice")
        )
    ) == [
        (2, 540, pytest.approx(2, rel=0.15), "sooner"),
        (8, 540, pytest.approx(8, rel=0.15), "keep"),
        (9, 0, None, None),
        (64, 540, pytest.approx(64, rel=0.3), "later"),
    ]


def test_includes_long_gaps_and_reports_bounds_when_all_or_no_pages_change(spark):
    """Each synthetic site has 20 pages fetched twice; cases are (gap days, pages changed, revisit days)."""
    cases = (425, 20, 3_000), (1, 0, 300), (1_000, 10, 300), (30, 0, 7), (90, 20, 1)
    cases_by_site = dict(enumerate(cases, 1))
    fetches, start = [], datetime(2020, 1, 1)
    for site_id, (gap_days, changed_count, _) in cases_by_site.items():
        for page in range(20):
            text = "new" if page < changed_count else "old"
            fetches.append(
                make_fetch(str(page), start.isoformat(), "old", site_id=site_id)
            )
            fetches.append(
                make_fetch(
                    str(page),
                    (start + timedelta(gap_days)).isoformat(),
                    text,
                    site_id=site_id,
                )
            )
    site_rows = [
        (site_id, "host", revisit_days)
        for site_id, (_, _, revisit_days) in cases_by_site.items()
    ]
    recommendations_df = revisits.revisit_advice(
        create_df(spark, fetches, f"{FETCH_SCHEMA.toDDL()}, site_id bigint"),
        create_df(spark, site_rows, "site_id bigint, host string, revisit_days int"),
    )
    assert sorted(collect_tuples(recommendations_df.drop("host", "revisit_days"))) == [
        (1, 20, 20, 20, pytest.approx(425 / math.log(41)), "at most", "sooner"),
        (2, 20, 0, 0, 20, "at least", "keep"),
        (3, 20, 10, 20, pytest.approx(1_000 / math.log(2)), None, "later"),
        (4, 20, 0, 0, 600, "at least", "later"),
        (5, 20, 20, 0, pytest.approx(90 / math.log(41)), "at most", "keep"),
    ]


def test_review_sample_is_stratified_by_error_codes(spark, folder, rows):
    strata = defaultdict(Counter)
    for row in rows:
        if row["is_ok"] and not row["is_valid"]:
            error_codes = ",".join(row["validation_errors"])
            strata[error_codes][row["doc_id"], row["url"], row["fetch_timestamp"]] += 1
    sample = collect_tuples(reports.quarantine_review_sample(spark, folder))
    assert {row[0] for row in sample} == set(strata)
    for error_codes, stratum in strata.items():
        sampled_rows = [row for row in sample if row[0] == error_codes]
        size = stratum.total()
        assert sorted(row[1:3] for row in sampled_rows) == [
            (n + 1, size) for n in range(min(20, size))
        ]
        assert not Counter(row[3:] for row in sampled_rows) - stratum
