import json
import re
from dataclasses import asdict
from datetime import date

import pytest

from crawlprep import DatedTable, GateFailed, InputRefused, curate, standard_rules
from crawlprep.jobs.compare import unmatched_rows
from crawlprep.jobs.feeds import curate_feeds
from crawlprep.plans import curation, curation_sql, steps, steps_sql
from crawlprep.reports.layout import folder_layout
from crawlprep.schema import DERIVED_COLUMNS, DOCUMENT_SCHEMA, STANDARD_COLUMNS
from crawlprep.storage.summaries import read_summaries
from tests.helpers import (
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    create_df,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes fetches as JSONL and curates them, reusing the output paths."""

    def run_job(*rows, **options):
        input_path = tmp_path / "input.jsonl"
        input_path.write_text("".join(json.dumps(row) + "\n" for row in rows))
        output_paths = (str(tmp_path / name) for name in ("out put", "quarantine"))
        return curate(spark, str(input_path), *output_paths, **options)

    return run_job


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "out put"))


def make_crawl_with_invalid_rows():
    return [
        make_fetch(
            doc_id="" if i % 10 == 0 else f"doc_{i}",
            url="" if i % 15 == 0 else "example.com/page",
            status=404 if i % 7 == 0 else 200,
            raw_html="" if i % 12 == 0 or i == 5 else "<p>hello world</p>",
            raw_text="fallback text" if i % 12 == 0 else "",
        )
        for i in range(200)
    ]


@pytest.mark.parametrize("mode, extra", [("baseline", ("source_line",)), ("tuned", ())])
def test_both_modes_split_valid_and_invalid_rows_identically(
    spark, run, table, mode, extra
):
    summary = run(
        *make_crawl_with_invalid_rows(), mode=mode, shuffle_partitions=3, repartition=5
    )
    assert (summary.input_rows, summary.output_rows, summary.invalid_rows) == (
        200,
        147,
        24,
    )
    assert summary.repartition == (5 if mode == "tuned" else None)
    assert collect_multiset(table.read(), "text") == {
        "hello world": 136,
        "fallback text": 11,
    }
    assert table.read().schema == DOCUMENT_SCHEMA
    quarantine_df = spark.read.parquet(summary.invalid_output_path)
    assert tuple(quarantine_df.columns) == STANDARD_COLUMNS + extra + DERIVED_COLUMNS
    assert quarantine_df.count() == 24
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_run_overwrites_all_partitions_despite_dynamic_overwrite_mode(
    run, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    run(make_fetch("old", "2025-03-01"))
    run(make_fetch("new", "2025-03-02"), make_fetch("undated", "soon"))
    assert collect_multiset(table.read(), "doc_id", "fetch_date") == {
        ("new", date(2025, 3, 2)): 1,
        ("undated", None): 1,
    }


def test_input_without_valid_rows_produces_empty_table(run, table):
    summary = run(make_fetch(None), make_fetch(status=500))
    assert (summary.output_rows, summary.invalid_rows, summary.output_files_count) == (
        0,
        1,
        0,
    )
    assert table.read().schema.names == DOCUMENT_SCHEMA.names
    assert table.read().count() == 0


def test_failed_quality_gate_and_rejected_input_write_nothing(spark, run, tmp_path):
    run(make_fetch("kept"), make_fetch(""))
    mtimes_before = data_files(tmp_path)
    with pytest.raises(GateFailed, match="1 documents have a null doc_id"):
        run(make_fetch(None), rules=standard_rules()[1:])
    with pytest.raises(InputRefused, match="^Missing required columns"):
        run({"doc_id": "d", "raw_html": "x"})
    assert data_files(tmp_path) == mtimes_before
    assert read_summaries(spark, str(tmp_path / "out put_runs")).count() == 1


def test_only_completed_runs_write_a_summary(spark, run, tmp_path):
    def abort_run(output_name):
        raise curation.RunStopped(output_name)

    first_summary = run(make_fetch("a"))
    with pytest.raises(curation.RunStopped, match="documents"):
        run(make_fetch("b"), make_fetch("c"), after_write=abort_run)
    second_summary = run(make_fetch("b"), make_fetch("c"))
    summaries = collect_dicts(
        read_summaries(spark, str(tmp_path / "out put_runs")).orderBy("input_rows")
    )
    assert summaries == [asdict(first_summary), asdict(second_summary)]
    assert re.fullmatch(r"\d{8}T\d{6}Z", second_summary.timestamp_utc)


def test_run_recomputes_rows_after_cache_is_cleared(spark, run):
    summary = run(
        *make_crawl_with_invalid_rows(),
        after_write=lambda _: spark.catalog.clearCache(),
    )
    assert (
        spark.read.parquet(summary.invalid_output_path).count()
        == summary.invalid_rows
        == 24
    )


def test_layout_stats_match_output_files(spark, run, tmp_path):
    summary = run(
        make_fetch("a", "2025-03-01"),
        make_fetch("b", "2025-03-02"),
        make_fetch("c", None),
    )
    part_files = list((tmp_path / "out put").rglob("part-*"))
    total_bytes = sum(part_file.stat().st_size for part_file in part_files)
    assert (summary.output_files_count, summary.output_size_bytes) == (
        len(part_files),
        total_bytes,
    )
    assert collect_tuples(folder_layout(spark, summary.output_path + "/")) == [
        (3, len(part_files), total_bytes)
    ]
    assert (
        collect_tuples(
            folder_layout(spark, summary.output_path + "/fetch_date=2025-03-01")
        )[0][0]
        == 0
    )


@pytest.mark.parametrize(
    "output, quarantine",
    [("in", "q"), (".", "q"), ("out", "out/q"), ("q/out", "q"), ("out", "in/")],
)
def test_rejects_overlapping_paths(spark, tmp_path, output, quarantine):
    with pytest.raises(ValueError, match="would destroy"):
        curate(
            spark, f"{tmp_path}/in", f"{tmp_path}/{output}", f"{tmp_path}/{quarantine}"
        )


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="Unknown mode"):
        curate(spark, "in", "out", mode="fast")


def test_feeds_share_quarantine_and_are_validated_before_any_write(spark, tmp_path):
    feeds = {
        name: str(tmp_path / f"{name}.parquet") for name in ("html", "text", "heads")
    }
    df = create_fetches_df(spark, make_fetch("a"), make_fetch(None))
    df.drop("raw_text").write.parquet(feeds["html"])
    df.withColumnRenamed("raw_text", "x").withColumnRenamed(
        "raw_html", "raw_text"
    ).write.parquet(feeds["text"])
    df.drop("raw_text", "raw_html").write.parquet(feeds["heads"])
    output_path = tmp_path / "out"
    quarantine_path = tmp_path / "quarantine"

    with pytest.raises(InputRefused, match="feed heads"):
        curate_feeds(spark, feeds, str(output_path), str(quarantine_path))
    assert not output_path.exists()
    del feeds["heads"]
    curate_feeds(spark, feeds, str(output_path), str(quarantine_path))
    assert collect_multiset(DatedTable(spark, str(output_path)).read(), "text") == {
        "hello": 1,
        "<p>hello</p>": 1,
    }
    assert collect_multiset(spark.read.parquet(str(quarantine_path)), "feed") == {
        "html": 1,
        "text": 1,
    }


def test_count_unmatched_rows_includes_duplicates(spark):
    left_df = create_df(spark, [("a", None)] * 3 + [("b", "x")], "k string, v string")
    right_df = create_df(
        spark, [("a", None), ("a", ""), ("b", "x")], "k string, v string"
    )
    assert unmatched_rows(left_df, right_df) == (2, 1)


@pytest.fixture(scope="module")
def crawl(data_dir):
    """Return the main crawl's expected row counts and per-date document counts, computed in SQL."""
    [counts] = collect_dicts(run_duckdb_query(data_dir, steps_sql.ROW_COUNTS))
    per_date_sql = f"SELECT fetch_date, count(*) FROM ({curation_sql.PUBLISHED_DOCUMENTS}) GROUP BY 1"
    return counts, dict(collect_tuples(run_duckdb_query(data_dir, per_date_sql)))


def test_stored_summary_matches_main_crawl_counts(spark, data_dir, crawl):
    counts, counts_by_date = crawl
    [summary] = collect_dicts(curation.run_summary(spark, data_dir))
    settings = summary["mode"], summary["shuffle_partitions"], summary["repartition"]
    assert settings == ("baseline", 200, None)
    assert all(
        summary[key] == counts[key]
        for key in ("input_rows", "output_rows", "invalid_rows")
    )
    assert (
        summary["output_files_count"]
        == len(data_files(summary["output_path"]))
        >= len(counts_by_date)
    )


def test_modes_produce_same_output_on_main_crawl(spark, data_dir, crawl):
    counts, counts_by_date = crawl
    baseline, tuned = collect_dicts(
        curation.compare_modes(spark, data_dir).orderBy("mode")
    )
    for result, column_count in ((baseline, 18), (tuned, 15)):
        assert result["output_rows"] == counts["output_rows"]
        assert result["invalid_rows"] == counts["invalid_rows"]
        assert (result["quarantine_columns"], result["unmatched_rows"]) == (
            column_count,
            0,
        )
    assert tuned["output_files"] == len(counts_by_date)
    improvement = 1 - tuned["runtime_seconds"] / baseline["runtime_seconds"]
    assert baseline["improvement_pct"] is None
    assert tuned["improvement_pct"] == pytest.approx(100 * improvement)


def test_layout_stats_on_main_crawl(spark, data_dir, crawl):
    _, counts_by_date = crawl
    layouts = {
        row[0]: row[1:]
        for row in collect_tuples(curation.output_layout_stats(spark, data_dir))
    }
    assert layouts["missing"] == (0, 0, 0)
    assert (
        len(counts_by_date)
        == layouts["written"][0]
        <= layouts["written"][1]
        < layouts["written"][2]
    )


def test_repartition_by_date_writes_one_file_per_small_partition(
    spark, data_dir, crawl
):
    _, counts_by_date = crawl
    expected = {(day, doc_count, 1): 1 for day, doc_count in counts_by_date.items()}
    assert collect_multiset(steps.repartition_by_date(spark, data_dir)) == expected


def test_folder_layout_counts_empty_partitions_and_temporary_files(spark, tmp_path):
    root = tmp_path / "a table %"
    (root / "fetch_date=2025-03-03").mkdir(parents=True)
    file_sizes = {
        "fetch_date=2025-03-01/part-0.parquet": 10,
        "fetch_date=2025-03-01/.part-0.parquet.crc": 12,
        "fetch_date=2025-03-02/part-0.parquet": 0,
        "_temporary/0/part-1.parquet": 100,
        "_SUCCESS": 0,
    }
    for name, size in file_sizes.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(bytes(size))
    assert collect_tuples(folder_layout(spark, str(root))) == [(3, 3, 110)]
    assert collect_tuples(
        folder_layout(spark, str(root / "fetch_date=2025-03-03"))
    ) == [(0, 0, 0)]


def test_quality_gate_fails_only_for_rule_set_allowing_null_ids(spark, workspace):
    workspace.save(
        create_fetches_df(
            spark, make_fetch(), make_fetch(None), make_fetch(raw_html=None)
        ),
        "fetches.parquet",
    )
    assert set(collect_tuples(steps.check_invariants(spark, workspace.root))) == {
        ("standard", True, ""),
        ("any id", False, "1 documents have a null doc_id"),
        ("any content", True, ""),
    }
