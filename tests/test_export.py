"""Test that the JSONL export stays in sync with the table and writes only changed date partitions."""

import json
from datetime import date
from pathlib import Path

import pytest

from crawlprep import DatedTable, documents
from crawlprep.jobs import maintenance
from crawlprep.jobs.export import Export
from crawlprep.storage import files
from crawlprep.storage.dated import NULL_DATE_PARTITION
from tests.helpers import (
    Stop,
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    collect_dicts,
    inject_failure_once,
)

SPECIAL_CHARS_TEXT = 'nul\x00 bell\x07 "quoted" back\\slash \x85     é 😀'


def make_fetches_for_day(day: int, *doc_ids: str) -> list[dict]:
    return [make_fetch(doc_id, f"2025-03-0{day}") for doc_id in doc_ids]


@pytest.fixture
def table(spark, workspace):
    rows = (
        *make_fetches_for_day(1, "a", "a", "b"),
        *make_fetches_for_day(2, "c"),
        *make_fetches_for_day(3, "d", "e"),
        make_fetch("odd", None, SPECIAL_CHARS_TEXT),
    )
    table = DatedTable(spark, workspace.path("documents"))
    table.replace_all(documents(create_fetches_df(spark, *rows)).repartition(4))
    return table


@pytest.fixture
def export(spark, table, workspace):
    export = Export(spark, workspace.path("export"))
    assert set(export.update(table, workspace.remove).values()) == {"added"}
    return export


def modify_partitions(table: DatedTable) -> None:
    """Replace the duplicate pair on March 1, drop March 2, rewrite March 3 unchanged and add March 4."""
    backfill_df = create_fetches_df(
        table.spark,
        *make_fetches_for_day(1, "x", "x", "b"),
        *make_fetches_for_day(3, "e", "d"),
        *make_fetches_for_day(4, "f"),
    )
    maintenance.backfill(
        table, documents(backfill_df), date(2025, 3, 1), date(2025, 3, 4)
    )


def get_export_file_mtimes(export: Export) -> dict[str, int]:
    return {
        name: mtime
        for name, mtime in data_files(export.path).items()
        if name.startswith("batch=")
    }


def assert_export_matches_table(export: Export, table: DatedTable) -> None:
    """Assert that the export, parsed as plain JSON, matches the table and has no orphaned data files."""
    assert collect_multiset(export.read()) == collect_multiset(table.read())
    root, lines = Path(export.path.removeprefix("file:")), []
    [manifest] = root.glob("_manifests/*/part-*")
    entries = list(map(json.loads, manifest.read_bytes().splitlines()))
    for entry in entries:
        partition_lines = [
            line
            for name in entry["files"]
            for line in (root / name).read_bytes().splitlines()
        ]
        assert len(partition_lines) == entry["rows"]
        assert {
            json.loads(line)["fetch_date"] or NULL_DATE_PARTITION
            for line in partition_lines
        } == {entry["date"]}
        lines += partition_lines
    expected = [json.dumps(row, default=str) for row in collect_dicts(table.read())]
    assert sorted(json.dumps(json.loads(line)) for line in lines) == sorted(expected)
    assert len(list(root.glob("date=*/*/part-*"))) == sum(
        len(entry["files"]) for entry in entries
    )


def test_writes_only_changed_partitions(table, export, workspace):
    mtimes_before = get_export_file_mtimes(export)
    modify_partitions(table)
    assert export.update(table, workspace.remove) == {
        "2025-03-01": "rewritten",
        "2025-03-02": "removed",
        "2025-03-03": "kept",
        "2025-03-04": "added",
        NULL_DATE_PARTITION: "kept",
    }
    assert_export_matches_table(export, table)
    assert data_files(f"{export.path}/date=2025-03-03").keys() <= mtimes_before.keys()


def test_skips_read_and_write_when_table_is_unchanged(table, export, monkeypatch):
    mtimes_before = data_files(export.path)
    inject_failure_once(monkeypatch, DatedTable, "read")
    assert set(export.update(table, pytest.fail).values()) == {"kept"}
    assert data_files(export.path) == mtimes_before


def test_table_compaction_does_not_trigger_export_rewrite(table, export, workspace):
    mtimes_before = get_export_file_mtimes(export)
    maintenance.compact(table)
    assert set(export.update(table, workspace.remove).values()) == {"kept"}
    assert get_export_file_mtimes(export) == mtimes_before


@pytest.mark.parametrize(
    "step",
    [(Export, "_write_manifest"), (files, "move_to_new"), (Export, "outdated_folders")],
)
def test_interrupted_export_stays_consistent_and_can_be_retried(
    table, export, workspace, monkeypatch, step
):
    rows_before = collect_multiset(table.read())
    modify_partitions(table)
    inject_failure_once(monkeypatch, *step)
    with pytest.raises(Stop):
        export.update(table, workspace.remove)
    assert collect_multiset(export.read()) in (
        rows_before,
        collect_multiset(table.read()),
    )
    export.update(table, workspace.remove)
    assert_export_matches_table(export, table)


def test_retains_outdated_files_without_delete_callback(table, export):
    mtimes_before = data_files(export.path)
    modify_partitions(table)
    export.update(table)
    assert mtimes_before.keys() < data_files(export.path).keys()
    assert collect_multiset(export.read()) == collect_multiset(table.read())
    assert len(export.outdated_folders()) == 3


def test_removes_all_partitions_when_table_is_truncated(table, export, workspace):
    table.replace_all(table.read([]))
    assert set(export.update(table, workspace.remove).values()) == {"removed"}
    assert_export_matches_table(export, table)


def test_rejects_export_path_inside_source_table(spark, table):
    with pytest.raises(ValueError, match="within its table"):
        Export(spark, f"{table.path}/export").update(table)
