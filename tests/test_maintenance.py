import math
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crawlprep import DatedTable, Rule, documents, publish, standard_rules
from crawlprep.jobs import loads, maintenance
from crawlprep.jobs.latest import open_latest_table, merge_crawl
from crawlprep.jobs.replay import replay_quarantine, replayed_rows, find_unambiguous_ids
from crawlprep.plans import curation_sql
from crawlprep.plans.maintenance import audit_after_maintenance, compact_partitions
from crawlprep.reports.audit import audit_documents
from crawlprep.reports.layout import date_layout
from crawlprep.storage.journal import Journal
from tests.helpers import (
    Stop,
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    create_df,
    get_physical_plan,
    collect_dicts,
    run_duckdb_query,
    inject_failure_once,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "documents"))


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def make_march_timestamp(day: int) -> str:
    return f"2025-03-{day:02d}T12:00:00"


def get_unchanged_partitions(mtimes_before: dict, table: DatedTable) -> set[str]:
    """Return the date partitions with no added, removed or modified files."""
    mtimes_after = data_files(table.path)
    changed_files = {
        path for path, _ in set(mtimes_before.items()) ^ set(mtimes_after.items())
    }
    dates = [
        {path.split("/")[0].split("=")[1] for path in paths}
        for paths in (mtimes_before, changed_files)
    ]
    return dates[0] - dates[1]


def test_load_resumes_after_failure_between_outputs(
    spark, table, quarantine, monkeypatch
):
    first_df = create_fetches_df(
        spark, make_fetch("a", make_march_timestamp(1)), make_fetch(None)
    )
    late_df = create_fetches_df(
        spark,
        make_fetch("b", make_march_timestamp(1)),
        make_fetch("b", make_march_timestamp(1)),
        make_fetch(""),
    )
    loads.load_delivery(first_df, table, quarantine, "first")
    inject_failure_once(monkeypatch, loads, "append_once")
    with pytest.raises(Stop):
        loads.load_delivery(late_df, table, quarantine, "late")
    with pytest.raises(RuntimeError, match="First resume"):
        maintenance.compact(table)

    for delivery_df, load_id in (
        (late_df, "late"),
        (late_df, "late"),
        (first_df, "first"),
    ):
        counts = loads.load_delivery(delivery_df, table, quarantine, load_id)
    assert (counts.input_rows, counts.output_rows) == (2, 1)
    assert collect_multiset(table.read(), "doc_id") == {"a": 1, "b": 2}
    assert collect_multiset(spark.read.parquet(quarantine), "doc_id") == {
        None: 1,
        "": 1,
    }
    assert collect_multiset(loads.read_load_log(table)) == {
        ("first", 2, 1, 1, 0): 1,
        ("late", 3, 2, 1, 0): 1,
    }


def test_backfill_overwrites_and_clears_only_partitions_in_range(spark, table):
    existing_df = create_fetches_df(
        spark, *(make_fetch(f"old{d}", make_march_timestamp(d)) for d in (1, 2, 3, 6))
    )
    table.replace_all(documents(existing_df))
    mtimes_before = data_files(table.path)
    backfill_df = create_fetches_df(
        spark,
        *(make_fetch(f"new{d}", make_march_timestamp(d)) for d in (1, 2, 4)),
        make_fetch("undated", None),
    )
    for _ in range(2):
        maintenance.backfill(
            table, documents(backfill_df), date(2025, 3, 2), date(2025, 3, 5)
        )
        assert collect_multiset(table.read(), "doc_id") == dict.fromkeys(
            ["old1", "new2", "new4", "old6"], 1
        )
    assert get_unchanged_partitions(mtimes_before, table) == {
        "2025-03-01",
        "2025-03-06",
    }


def test_remove_gone_pages_rewrites_only_affected_partitions(spark, table):
    published = [
        ("gone", 1),
        ("gone", 2),
        ("gone", 5),
        ("back", 2),
        ("tied", 3),
        ("timeout", 3),
    ]
    rows = [
        make_fetch(doc_id, make_march_timestamp(day)) for doc_id, day in published
    ] + [make_fetch("gone", None)]
    table.replace_all(documents(create_fetches_df(spark, *rows)))
    mtimes_before = data_files(table.path)
    responses = [
        ("gone", make_march_timestamp(5), 410),
        ("gone", "unreadable", 200),
        ("back", make_march_timestamp(5), 404),
        ("back", make_march_timestamp(6), 200),
        ("tied", make_march_timestamp(5), 404),
        ("tied", make_march_timestamp(5), 200),
        ("timeout", make_march_timestamp(5), 404),
        ("timeout", make_march_timestamp(5), None),
    ]
    checks_df = create_fetches_df(
        spark,
        *(
            make_fetch(doc_id, timestamp, status=status)
            for doc_id, timestamp, status in responses
        ),
    )

    rewritten_partitions = maintenance.remove_gone_pages(table, checks_df)
    assert rewritten_partitions == [
        "2025-03-01",
        "2025-03-02",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert collect_multiset(
        table.read(), "doc_id", F.day("fetch_date")
    ) == dict.fromkeys(published[2:], 1)
    assert get_unchanged_partitions(mtimes_before, table) == {
        "2025-03-03",
        "2025-03-05",
    }
    assert maintenance.remove_gone_pages(table, checks_df) == []


@pytest.fixture
def scattered(spark, table):
    """Write three fragmented partitions (one null) with duplicates, and one single-file partition."""
    rows = [
        make_fetch(
            f"d{i % 50}",
            (make_march_timestamp(1), make_march_timestamp(2), None)[i % 3],
        )
        for i in range(300)
    ]
    table.replace_all(documents(create_fetches_df(spark, *rows)).repartition(6))
    table.append(
        documents(
            create_fetches_df(spark, make_fetch("alone", make_march_timestamp(9)))
        ),
        "late",
    )
    return collect_multiset(table.read())


@pytest.mark.parametrize("file_bytes", [2**27, 12_000])
def test_compaction_preserves_rows_and_meets_target_file_count(
    table, scattered, file_bytes
):
    mtimes_before = data_files(table.path)
    layout_before = {
        row["fetch_date"]: row
        for row in collect_dicts(maintenance.compact(table, file_bytes))
    }
    assert collect_multiset(table.read()) == scattered
    for row in collect_dicts(date_layout(table)):
        stats_before = layout_before.pop(row["fetch_date"])
        target_file_count = min(
            stats_before["data_files"],
            math.ceil(stats_before["size_bytes"] / file_bytes),
        )
        assert row["data_files"] == target_file_count < 6
    assert not layout_before
    assert get_unchanged_partitions(mtimes_before, table) == {"2025-03-09"}


def test_compaction_recovers_all_rows_after_interrupted_partition_swap(
    table, scattered, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(table.folder("2025-03-01"))
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DatedTable, "_overwrite_dates", delete_partition_and_fail)
        maintenance.compact(table)
    assert collect_multiset(table.read()) != scattered
    maintenance.compact(table)
    assert collect_multiset(table.read()) == scattered
    assert len(data_files(table.path)) == 4


def test_rewrite_refuses_to_drop_columns_missing_from_schema(spark, table):
    documents_df = documents(
        create_fetches_df(spark, make_fetch("a"), make_fetch("b"))
    ).withColumn("owner", F.lit("x"))
    extended_table = DatedTable(spark, table.path, documents_df.schema)
    for load_id in ("one", "two"):
        extended_table.append(documents_df, load_id)
    with pytest.raises(ValueError, match="would drop its columns"):
        maintenance.compact(table)
    maintenance.compact(extended_table)
    assert (
        collect_multiset(extended_table.read(), "owner"),
        len(data_files(table.path)),
    ) == ({"x": 4}, 1)


@pytest.mark.parametrize("day", [1, 2])
def test_extra_column_in_any_file_blocks_rewrite(spark, table, day):
    base_df = documents(
        create_fetches_df(
            spark,
            make_fetch("a", make_march_timestamp(1)),
            make_fetch("b", make_march_timestamp(2)),
        )
    )
    licensed_df = documents(
        create_fetches_df(spark, make_fetch("c", make_march_timestamp(day)))
    ).withColumn("licence", F.lit("x"))
    for load_id in ("a", "b"):
        table.append(base_df, load_id)
    DatedTable(spark, table.path, licensed_df.schema).append(licensed_df, "z")
    mtimes_before = data_files(table.path)
    checks_df = create_fetches_df(
        spark,
        make_fetch("a", make_march_timestamp(9), status=404),
        make_fetch("b", make_march_timestamp(9), status=404),
    )
    with pytest.raises(ValueError, match="licence"):
        maintenance.compact(table)
    with pytest.raises(ValueError, match="licence"):
        maintenance.remove_gone_pages(table, checks_df)
    assert data_files(table.path) == mtimes_before


def test_main_crawl_compacts_to_one_file_per_partition(spark, data_dir):
    totals_sql = f"""SELECT fetch_date, count(*), sum(content_length)::BIGINT
                FROM ({curation_sql.PUBLISHED_DOCUMENTS}) GROUP BY 1"""
    report = collect_tuples(compact_partitions(spark, data_dir))
    assert {row[:3] for row in report} == set(
        collect_tuples(run_duckdb_query(data_dir, totals_sql))
    )
    assert {row[4] for row in report} == {1}
    assert max(row[3] for row in report) > 1


def test_retention_deletes_expired_partitions_via_callback(spark, workspace):
    table = DatedTable(spark, workspace.path("documents"))
    rows = [
        make_fetch("a", make_march_timestamp(1)),
        make_fetch("a", make_march_timestamp(1)),
        make_fetch("b", make_march_timestamp(2)),
        make_fetch("c", None),
    ]
    table.replace_all(documents(create_fetches_df(spark, *rows)))
    mtimes_before = data_files(table.path)
    report_df = maintenance.expire_partitions(table, date(2025, 3, 2), workspace.remove)
    assert set(collect_tuples(report_df)) == {
        (date(2025, 3, 1), True, 2, 0),
        (date(2025, 3, 2), False, 1, 1),
        (None, False, 1, 1),
    }
    assert not Path(table.folder("2025-03-01")).exists()
    assert get_unchanged_partitions(mtimes_before, table) == {
        "2025-03-02",
        "__HIVE_DEFAULT_PARTITION__",
    }


def test_retention_expires_year_zero_but_not_year_10000(spark, table):
    timestamps = ["0000-01-01", "9999-12-31T23:00:00-05:00"]
    table.replace_all(
        documents(
            create_fetches_df(
                spark, *(make_fetch(time=timestamp) for timestamp in timestamps)
            )
        )
    )
    assert maintenance.find_expired_partitions(table, date(2025, 3, 2)) == [
        "0000-01-01"
    ]
    assert table.read(table.keys()).filter(F.col("fetch_date").isNotNull()).count() == 2


def test_audit_counts_each_violation_type(spark):
    # Synthetic data: one document per day, each after the first with one corrupted column.
    invalid_values = {
        "doc_id": " ",
        "text": "hel\no",
        "domain": "",
        "content_length": 4,
        "is_valid": None,
    }
    valid_df = documents(
        create_fetches_df(
            spark, *(make_fetch(time=make_march_timestamp(day)) for day in range(1, 7))
        )
    )
    corrupted_df = valid_df.withColumns(
        {
            column: F.when(F.day("fetch_date") == day, value).otherwise(F.col(column))
            for day, (column, value) in enumerate(invalid_values.items(), 2)
        }
    )
    assert [
        row[2:] for row in sorted(collect_tuples(audit_documents(corrupted_df)))
    ] == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 0, 0, 0, 0, 0, False),
        (0, 1, 0, 0, 1, 0, False),
        (0, 0, 1, 0, 0, 0, False),
        (0, 0, 0, 1, 0, 0, False),
        (0, 0, 0, 0, 0, 1, False),
    ]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    first_df = create_fetches_df(
        spark,
        make_fetch("a", make_march_timestamp(2), "kept"),
        make_fetch("b", None),
        make_fetch("c", url="u1"),
    )
    second_df = create_fetches_df(
        spark,
        make_fetch("a", make_march_timestamp(1)),
        make_fetch("b", text="dated"),
        make_fetch("c", url="u2"),
    )
    for name, crawls in {
        "forward": (first_df, second_df, second_df),
        "backward": (second_df, first_df),
    }.items():
        table = open_latest_table(spark, str(tmp_path / name))
        for crawl_df in crawls:
            merge_crawl(table, crawl_df)
        assert set(
            collect_tuples(table.read().select("url", "fetched_at", "text"))
        ) == {
            ("https://a.example/a", datetime(2025, 3, 2, 12), "kept"),
            ("https://a.example/b", datetime(2025, 3, 1, 12), "dated"),
            ("u2", datetime(2025, 3, 1, 12), "hello"),
        }


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = open_latest_table(spark, str(tmp_path))
    crawl_df = create_fetches_df(
        spark,
        *(
            make_fetch(f"d{n}", make_march_timestamp(2), f"text {n}")
            for n in range(500)
        ),
    )
    merge_crawl(table, crawl_df)
    mtimes_before = data_files(tmp_path)
    merge_crawl(table, crawl_df)
    assert data_files(tmp_path) == mtimes_before
    merge_crawl(
        table,
        create_fetches_df(
            spark,
            make_fetch("d1", make_march_timestamp(1), "old"),
            make_fetch("d2", make_march_timestamp(3), "new"),
        ),
    )
    assert mtimes_before.items() <= data_files(tmp_path).items()
    assert table.read_unmerged().count() == 501
    latest_df = table.read()
    assert collect_multiset(latest_df.filter("doc_id IN ('d1', 'd2')"), "text") == {
        "text 1": 1,
        "new": 1,
    }
    assert latest_df.count() == 500
    assert (
        "Partial"
        in get_physical_plan(latest_df).split("WindowGroupLimit", 2)[2].splitlines()[0]
    )


def test_table_passes_audit_after_loads_backfill_replay_and_compaction(spark, data_dir):
    audit_rows = collect_dicts(audit_after_maintenance(spark, data_dir))
    assert all(row["is_sound"] for row in audit_rows)
    assert date(2025, 3, 30) in {row["fetch_date"] for row in audit_rows}


def test_id_lookup_excludes_replayed_rows_after_compaction(spark, table, quarantine):
    recoverable_row = make_fetch(
        "hidden", url="u", raw_html="<br>", raw_text="repaired text"
    )
    publish(
        create_fetches_df(
            spark, make_fetch("other"), recoverable_row, make_fetch(None, url="u")
        ),
        table.path,
        quarantine,
    )
    replay_quarantine(table, quarantine)
    maintenance.compact(table)
    assert len(data_files(table.folder("2025-03-01"))) == 1
    replay_quarantine(table, quarantine)
    assert collect_multiset(table.read(), "doc_id") == {"other": 1, "hidden": 1}


def test_replay_filters_urls_before_aggregation(spark, table, as_if_large):
    table.replace_all(
        documents(
            create_fetches_df(
                spark, make_fetch("a", url="u1"), make_fetch("b", url="u2")
            )
        )
    )
    ids_df = find_unambiguous_ids(
        table.read(), replayed_rows(table), create_df(spark, [("u1",)], "url string")
    )
    plan = get_physical_plan(ids_df)
    assert plan.index("partial_sum") < plan.index("LeftSemi")
    assert collect_tuples(ids_df) == [("u1", "a")]


def test_replay_applies_custom_validation_rules(spark, table, quarantine):
    rules = [*standard_rules(), Rule("too_short", F.col("content_length") < 9)]
    rows = [
        make_fetch(text, raw_html="<br>", raw_text=text)
        for text in ("short", "long enough")
    ]
    publish(create_fetches_df(spark, *rows), table.path, quarantine, rules=rules)
    result_df = replay_quarantine(table, quarantine, rules)
    assert collect_multiset(result_df, "validation_errors") == {
        ("too_short",): 1,
        (): 1,
    }
    assert collect_multiset(table.read(), "text") == {"long enough": 1}
    assert collect_multiset(spark.read.parquet(quarantine), "doc_id") == {"short": 1}


def test_replay_leaves_unrecoverable_rows_unchanged(spark, table, quarantine):
    unrecoverable_df = create_fetches_df(
        spark, make_fetch(None, raw_html="<br>", raw_text="text")
    )
    for extra_column in ("site_id", "worker"):
        loads.load_delivery(
            unrecoverable_df.withColumn(extra_column, F.lit(7)),
            table,
            quarantine,
            extra_column,
        )
    columns = (
        *unrecoverable_df.columns,
        "site_id",
        "worker",
        "text",
        "validation_errors",
    )
    rows_before = collect_multiset(
        spark.read.parquet(quarantine, mergeSchema=True), *columns
    )
    replay_quarantine(table, quarantine)
    assert collect_multiset(spark.read.parquet(quarantine), *columns) == rows_before


@pytest.mark.parametrize("stopped", [False, True])
def test_replay_publishes_each_repaired_row_once(
    spark, table, quarantine, monkeypatch, stopped
):
    rows = [
        make_fetch("known", url="u1"),
        *[make_fetch(" ", url="u1", text="repaired id")] * 2,
        make_fetch("one", url="u2"),
        make_fetch("other", url="u2"),
        make_fetch(None, url="u2"),
        make_fetch("hidden", url="u3", raw_html="<br>", raw_text="repaired text"),
        make_fetch(None, url="u3"),
        make_fetch("hopeless", raw_html="<br>"),
    ]
    publish(create_fetches_df(spark, *rows), table.path, quarantine)
    if stopped:
        inject_failure_once(monkeypatch, Journal, "finish")
        with pytest.raises(Stop):
            replay_quarantine(table, quarantine)
        with pytest.raises(RuntimeError, match="First resume"):
            loads.load_delivery(
                create_fetches_df(spark, make_fetch()), table, quarantine, "next"
            )

    assert collect_multiset(replay_quarantine(table, quarantine), "is_valid") == {
        True: 3,
        False: 3,
    }
    assert collect_multiset(replay_quarantine(table, quarantine), "is_valid") == {
        False: 3
    }
    assert collect_multiset(
        table.read().filter("text <> 'hello'"), "doc_id", "text"
    ) == {
        ("known", "repaired id"): 2,
        ("hidden", "repaired text"): 1,
    }
    assert collect_multiset(spark.read.parquet(quarantine), "doc_id") == {
        None: 2,
        "hopeless": 1,
    }
