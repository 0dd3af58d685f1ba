import math
import re
import statistics
import string
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from crawlprep.plans import curation
from crawlprep.sources.synthetic import (
    resolve_row_count,
    generate_hosts,
    generate_fetches,
)
from tests.helpers import (
    collect_multiset,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)

START = datetime(2025, 3, 9)
PAGE_PATTERN = re.compile(
    r"<html><body><h1>([a-z ]+)</h1><p>([a-z ]+)</p></body></html>"
)


def assert_proportion_close(count: int, total: int, probability: float):
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def test_seeded_generation_is_deterministic_across_partitioning_and_time_zones(
    spark, configure
):
    def collect_corpus(**options):
        return collect_multiset(
            generate_fetches(spark, 3_000, start=START, **options).drop("raw_html")
        ) + collect_multiset(
            generate_fetches(spark, 40, start=START, **options), "raw_html"
        )

    baseline = collect_corpus(partitions=1)
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert collect_corpus(partitions=7) == baseline
    assert collect_corpus(seed=14) != baseline


def test_corpus_matches_expected_format_and_distributions(spark, larger_data_dir):
    rows = collect_dicts(curation.generate_corpus(spark, larger_data_dir))
    [(fetch_count,)] = collect_tuples(
        run_duckdb_query(larger_data_dir, "SELECT count(*) FROM fetches")
    )
    hosts_sql = "SELECT host FROM sites WHERE host IS NOT NULL ORDER BY site_id LIMIT 5"
    assert sorted(int(row["doc_id"][4:]) for row in rows) == list(
        range(math.ceil(fetch_count / 10))
    )

    host_counts = Counter()
    word_counts = Counter()
    char_counts = Counter()
    paragraph_lengths = []
    for row in rows:
        doc_index = int(row["doc_id"].removeprefix("doc_"))
        fetched_at = curation.CORPUS_START + timedelta(seconds=5 * doc_index)
        assert row["fetch_timestamp"] == fetched_at.isoformat()
        assert row["content_type"] == "text/html"
        host_counts[
            re.fullmatch(f"https://(.+)/article/{doc_index}", row["url"])[1]
        ] += 1
        heading, paragraph = PAGE_PATTERN.fullmatch(row["raw_html"]).groups()
        assert len(heading.split(" ")) == max(10, len(paragraph) // 6)
        word_counts.update(heading.split(" "))
        char_counts.update(paragraph)
        paragraph_lengths.append(len(paragraph))

    assert set(host_counts) == {
        host for (host,) in collect_tuples(run_duckdb_query(larger_data_dir, hosts_sql))
    }
    assert (len(word_counts), set(char_counts)) == (
        13,
        set(string.ascii_lowercase + " "),
    )
    for counts in (host_counts, word_counts, char_counts):
        for count in counts.values():
            assert_proportion_close(count, counts.total(), 1 / len(counts))
    status_counts = Counter(row["http_status"] for row in rows)
    assert set(status_counts) == {200, 404}
    assert_proportion_close(status_counts[404], len(rows), 0.05)
    assert 200 <= min(paragraph_lengths) and max(paragraph_lengths) <= 4_000
    assert abs(statistics.mean(paragraph_lengths) - 2_100) <= 5 * 3_801 / math.sqrt(
        12 * len(rows)
    )


@pytest.mark.parametrize(
    "options, rows",
    [
        ({}, 10_000),
        ({"rows": 7, "target_mb": 0}, 7),
        ({"rows": 7, "target_mb": 3}, 1_536),
        ({"target_mb": 3, "target_gb": 0.5, "avg_doc_kb": 4}, 131_072),
        ({"target_mb": 1, "avg_doc_kb": 0}, 4_096),
        ({"target_gb": 0}, 1),
    ],
)
def test_resolves_row_count_from_size_targets(options, rows):
    assert resolve_row_count(**options) == rows


def test_generate_fetches_requires_at_least_one_host(spark):
    with pytest.raises(ValueError, match="at least one host"):
        generate_fetches(spark, 1, generate_hosts(0))


def test_generate_and_curate_publishes_all_successful_fetches(spark, data_dir):
    report_df = curation.generate_and_curate(spark, data_dir)
    [(day, generated_count, published_count, quarantined_count)] = collect_tuples(
        report_df
    )
    assert (day, generated_count, quarantined_count) == (date(2025, 3, 1), 512, 0)
    assert (
        published_count
        == collect_multiset(generate_fetches(spark, generated_count), "http_status")[
            200
        ]
    )
