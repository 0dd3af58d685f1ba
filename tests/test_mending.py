"""Tests for repairing, redating and reconciling a stored table."""

import hashlib
import random
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from crawlprep import DatedTable, Rule, publish, read_quarantine, standard_rules
from crawlprep.jobs import maintenance
from crawlprep.jobs.redate import RedateSummary, redate
from crawlprep.jobs.repair import RepairSummary, read_unrepairable_rows, repair_table
from crawlprep.operators.enrich import get_valid_rows
from crawlprep.plans.maintenance import audit_published_table, repair_published_table
from crawlprep.reports.audit import audit_documents
from crawlprep.reports.reconcile import discrepancies_per_date, reconcile
from crawlprep.schema import DOCUMENT_SCHEMA, FETCH_SCHEMA
from crawlprep.storage import dated
from crawlprep.storage.journal import Journal
from tests.helpers import (
    Stop,
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    create_df,
    get_physical_plan,
    inject_failure_once,
    collect_tuples,
)

# Fail before the journal entry, before and after the append, and before and after the overwrite.
FAILURE_POINTS = [
    (Journal, "begin", 1),
    (dated, "append_once", 1),
    (Journal, "finish", 1),
    (DatedTable, "_overwrite_dates", 1),
    (Journal, "finish", 2),
]
parametrize_failure_points = pytest.mark.parametrize(
    "step", FAILURE_POINTS, ids=lambda step: f"{step[1]}-{step[2]}"
)


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "documents"))


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def make_document(day: int | None, original_text: str = "a b", **overrides) -> dict:
    """Build a synthetic document whose length and hash default to those of ``original_text``."""
    return {
        "doc_id": "d",
        "url": "https://A.example/",
        "domain": "a.example",
        "fetch_date": day and date(2025, 2, day),
        "text": original_text,
        "content_length": len(original_text),
        "content_hash": hashlib.sha256(original_text.encode()).hexdigest(),
        "language_guess": "en",
        "is_valid": True,
        "validation_errors": [],
    } | overrides


REPAIRABLE_DOCUMENTS = [
    make_document(2, " a\n\tb "),
    make_document(2, content_length=None),
    make_document(2, content_hash="0"),
    make_document(None, domain=None, is_valid=False, validation_errors=[None]),
]
UNREPAIRABLE_DOCUMENTS = {
    ("doc_id_missing",): make_document(2, doc_id=" ", domain="kept as stored"),
    ("url_missing", "text_empty"): make_document(3, "\n", url=None),
    ("text_unverified",): make_document(3, text="a"),
    ("text_empty", "text_unverified"): make_document(3, text=None, content_length=None),
}


@pytest.fixture
def damaged(spark, table):
    rows = [
        make_document(1),
        make_document(2),
        *REPAIRABLE_DOCUMENTS,
        *UNREPAIRABLE_DOCUMENTS.values(),
        *UNREPAIRABLE_DOCUMENTS.values(),
    ]
    table.replace_all(create_df(spark, rows, DOCUMENT_SCHEMA))
    return table


def assert_repaired(table: DatedTable, quarantine_path: str) -> None:
    valid_rows = [make_document(day) for day in (1, 2, 2, 2, 2, None)]
    assert collect_multiset(table.read()) == collect_multiset(
        create_df(table.spark, valid_rows, DOCUMENT_SCHEMA)
    )
    unrepairable_rows = collect_tuples(
        create_df(table.spark, list(UNREPAIRABLE_DOCUMENTS.values()), DOCUMENT_SCHEMA)
    )
    assert collect_multiset(read_unrepairable_rows(table, quarantine_path)) == {
        (*row, errors): 2
        for row, errors in zip(unrepairable_rows, UNREPAIRABLE_DOCUMENTS)
    }


def test_repair_fixes_or_quarantines_rows_and_skips_valid_partitions(
    damaged, quarantine, tmp_path
):
    valid_partition_mtimes = data_files(damaged.folder("2025-02-01"))
    affected_partitions = ["2025-02-02", "2025-02-03", dated.NULL_DATE_PARTITION]
    assert repair_table(damaged, quarantine) == RepairSummary(affected_partitions, 4, 8)
    assert_repaired(damaged, quarantine)
    assert data_files(damaged.folder("2025-02-01")) == valid_partition_mtimes

    mtimes_before = data_files(tmp_path)
    assert repair_table(damaged, quarantine) == RepairSummary([], 0, 0)
    assert data_files(tmp_path) == mtimes_before


@parametrize_failure_points
def test_interrupted_repair_resumes_without_data_loss_or_duplicates(
    damaged, quarantine, monkeypatch, step
):
    inject_failure_once(monkeypatch, *step)
    with pytest.raises(Stop):
        repair_table(damaged, quarantine)
    repair_table(damaged, quarantine)
    assert_repaired(damaged, quarantine)


def test_repair_recovers_from_partial_writes(damaged, quarantine, monkeypatch):
    """Simulate an append with one unpublished file and an overwrite with a missing partition."""
    inject_failure_once(monkeypatch, Journal, "finish")
    with pytest.raises(Stop):
        repair_table(damaged, quarantine)
    max(
        Path(quarantine).glob("part-*"), key=lambda part_file: part_file.stat().st_size
    ).unlink()
    shutil.rmtree(damaged.folder("2025-02-02"))
    repair_table(damaged, quarantine)
    assert_repaired(damaged, quarantine)


def test_next_write_completes_interrupted_repair_first(
    damaged, quarantine, monkeypatch
):
    inject_failure_once(monkeypatch, DatedTable, "_overwrite_dates")
    with pytest.raises(Stop):
        repair_table(damaged, quarantine)
    maintenance.compact(damaged)
    assert_repaired(damaged, quarantine)


def test_repair_preserves_extra_columns_or_raises(spark, table, quarantine):
    documents_df = create_df(spark, REPAIRABLE_DOCUMENTS, DOCUMENT_SCHEMA).withColumn(
        "owner", F.lit("x")
    )
    extended_table = DatedTable(spark, table.path, documents_df.schema)
    extended_table.replace_all(documents_df)
    with pytest.raises(ValueError, match="would drop its columns"):
        repair_table(table, quarantine)
    with pytest.raises(ValueError, match="would destroy"):
        repair_table(extended_table, f"{table.path}/aside")
    repair_table(extended_table, quarantine)
    assert collect_multiset(extended_table.read(), "text", "owner") == {("a b", "x"): 4}


def test_audit_finds_violations_before_repair_and_none_after(spark, data_dir):
    assert set(
        collect_multiset(audit_published_table(spark, data_dir), "is_sound")
    ) == {True, False}
    assert set(
        collect_multiset(
            audit_documents(repair_published_table(spark, data_dir)), "is_sound"
        )
    ) == {True}


def create_deliveries_df(spark, *rows: tuple):
    """Create a DataFrame of valid rows from (doc_id, fetch time, March delivery day) tuples."""
    schema = StructType([*FETCH_SCHEMA, StructField("delivered_at", TimestampType())])
    fetch_rows = [
        make_fetch(doc_id, timestamp, delivered_at=day and datetime(2025, 3, day))
        for doc_id, timestamp, day in rows
    ]
    return get_valid_rows(create_df(spark, fetch_rows, schema))


MISDATED_ROWS = [
    ("twin", None, 5),
    ("twin", None, 6),
    ("twin", None, None),
    ("twin", "2025-03-05", 5),
    ("early", "1970-01-01", 5),
    ("at the limit", "2025-04-05", 5),
    ("past the limit", "2025-04-06", 5),
]
EXPECTED_REDATED_COUNTS = {
    ("twin", date(2025, 3, 5)): 2,
    ("twin", date(2025, 3, 6)): 1,
    ("twin", None): 1,
    ("early", date(2025, 3, 5)): 1,
    ("at the limit", date(2025, 4, 5)): 1,
    ("past the limit", date(2025, 3, 5)): 1,
}


def test_redate_assigns_each_duplicate_its_own_delivery_date(spark, table):
    deliveries_df = create_deliveries_df(spark, *MISDATED_ROWS)
    table.replace_all(
        deliveries_df.withColumn("language_guess", F.lit("by a consumer"))
    )
    preserved_mtimes = data_files(table.folder("2025-03-05")) | data_files(
        table.folder("2025-04-05")
    )
    source_partitions = ["1970-01-01", "2025-04-06", dated.NULL_DATE_PARTITION]
    assert redate(table, deliveries_df) == RedateSummary(source_partitions, 4)
    assert (
        collect_multiset(table.read(), "doc_id", "fetch_date")
        == EXPECTED_REDATED_COUNTS
    )
    assert collect_multiset(table.read(), "language_guess") == {"by a consumer": 7}
    mtimes_before = data_files(table.path)
    assert preserved_mtimes.items() <= mtimes_before.items()
    assert redate(table, deliveries_df) == RedateSummary([], 0)
    assert data_files(table.path) == mtimes_before


@parametrize_failure_points
def test_interrupted_redate_resumes_without_data_loss_or_duplicates(
    spark, table, monkeypatch, step
):
    deliveries_df = create_deliveries_df(spark, *MISDATED_ROWS)
    table.replace_all(deliveries_df)
    inject_failure_once(monkeypatch, *step)
    with pytest.raises(Stop):
        redate(table, deliveries_df)
    redate(table, deliveries_df)
    assert (
        collect_multiset(table.read(), "doc_id", "fetch_date")
        == EXPECTED_REDATED_COUNTS
    )


def test_redate_keeps_unmatched_rows_and_does_not_restore_deleted_rows(spark, table):
    table.replace_all(
        create_deliveries_df(spark, *[("doubled", None, 5)] * 2, ("unknown", None, 5))
    )
    redate(
        table, create_deliveries_df(spark, ("doubled", None, 5), ("deleted", None, 5))
    )
    assert collect_multiset(
        table.read(), "doc_id", F.day("fetch_date")
    ) == dict.fromkeys([("doubled", 5), ("doubled", None), ("unknown", None)], 1)


def test_redate_moves_many_duplicates_between_the_same_partitions(
    spark, table, as_if_large
):
    rng = random.Random(3)
    days = [None, 1, 3, 5, 9]
    rows = [
        (rng.choice("aaabc"), rng.choice(days), rng.choice(days)) for _ in range(600)
    ]
    deliveries_df = create_deliveries_df(
        spark,
        *(
            (doc_id, day and f"2025-03-0{day}", delivery_day)
            for doc_id, day, delivery_day in rows
        ),
    )
    table.replace_all(deliveries_df.repartition(3))
    redate(table, deliveries_df, max_days_off=2)
    assert collect_multiset(table.read(), "doc_id", F.day("fetch_date")) == Counter(
        (
            doc_id,
            (
                delivery_day
                if delivery_day and (not day or abs(day - delivery_day) > 2)
                else day
            ),
        )
        for doc_id, day, delivery_day in rows
    )


def test_reconcile_reports_missing_duplicate_and_unexpected_rows(
    spark, table, quarantine
):
    duplicate_row = make_fetch("twice")
    undated_row = make_fetch("undated", None)
    rejected_row = make_fetch(None, raw_html=None)
    crawl_df = create_fetches_df(
        spark,
        duplicate_row,
        duplicate_row,
        undated_row,
        rejected_row,
        make_fetch("failed", status=500),
    )
    publish(crawl_df, table.path, quarantine)
    assert not collect_tuples(
        reconcile(crawl_df, table.read(), read_quarantine(spark, quarantine))
    )

    loaded_df = create_fetches_df(
        spark,
        duplicate_row,
        make_fetch("twice", text="other"),
        undated_row,
        *[rejected_row] * 3,
    )
    publish(loaded_df, table.path, quarantine)
    discrepancies_df = reconcile(
        crawl_df, table.read(), read_quarantine(spark, quarantine)
    )
    assert get_physical_plan(discrepancies_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(discrepancies_df)
    assert set(
        collect_tuples(discrepancies_df.drop("url", "fetch_date", "content_hash"))
    ) == {
        ("table", "twice", 2, 1, "lost"),
        ("table", "twice", 0, 1, "foreign"),
        ("quarantine", None, 1, 3, "doubled"),
    }
    assert set(
        collect_tuples(discrepancies_per_date(discrepancies_df).drop("fetch_date"))
    ) == {
        ("table", 1, 0, 1),
        ("quarantine", 0, 2, 0),
    }


def test_reconcile_uses_same_rules_and_types_as_publish(spark, table, quarantine):
    crawl_df = create_fetches_df(spark, make_fetch("1"), make_fetch("2", text="x"))
    crawl_df = crawl_df.withColumn("doc_id", F.col("doc_id").cast("long"))
    rules = [*standard_rules(), Rule("too_short", F.col("content_length") < 2)]
    publish(crawl_df, table.path, quarantine, rules=rules)
    output_dfs = table.read(), read_quarantine(spark, quarantine)
    assert not collect_tuples(reconcile(crawl_df, *output_dfs, rules))
    assert collect_multiset(
        reconcile(crawl_df, *output_dfs), "place", "doc_id", "finding"
    ) == {
        ("table", "2", "lost"): 1,
        ("quarantine", "2", "foreign"): 1,
    }
