"""Test distributed directory listing and cleanup of orphan files left by failed jobs."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crawlprep import DatedTable, documents
from crawlprep.jobs.sweep import find_orphan_files, remove_orphan_files
from crawlprep.reports.layout import folder_layout
from crawlprep.sources.listing import list_entries
from tests.helpers import (
    Stop,
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    inject_failure_once,
    collect_tuples,
)

ZERO_RETENTION = timedelta(0)


def create_files(root: Path, sizes: dict[str, int | None]) -> None:
    """Create files with the given sizes in bytes; a size of None creates a directory."""
    for name, size in sizes.items():
        (root / name if size is None else (root / name).parent).mkdir(
            parents=True, exist_ok=True
        )
        if size is not None:
            (root / name).write_bytes(bytes(size))


def list_local_entries(root: Path) -> set[tuple]:
    return {
        (
            str(path.relative_to(root)),
            path.is_dir(),
            0 if path.is_dir() else path.stat().st_size,
        )
        for path in root.rglob("*")
    }


@pytest.mark.parametrize("entries_per_task", [0, 500, 10**6])
def test_listing_is_independent_of_task_size(spark, tmp_path, entries_per_task):
    root = tmp_path / "é a%20b"
    create_files(
        root,
        {f"a/{n % 3}/x={n} ü/part-{n}": n for n in range(20)}
        | {"b/empty": None, "top": 1},
    )
    entries = collect_tuples(
        list_entries(spark, str(root), entries_per_task).drop("modified_at")
    )
    assert sorted(entries) == sorted(list_local_entries(root))


def test_listing_splits_large_staging_directory_across_tasks(spark, tmp_path):
    create_files(
        tmp_path, {f"_temporary/0/task_{n // 5}/d/part-{n}": 1 for n in range(2_000)}
    )
    counts_by_task = collect_multiset(
        list_entries(spark, str(tmp_path), 500), F.input_file_name()
    )
    assert counts_by_task.total() == 2_802
    assert len(counts_by_task) > 8 and max(counts_by_task.values()) < 500


@pytest.fixture
def table(spark, workspace):
    table = DatedTable(spark, workspace.path("documents"))
    table.replace_all(
        documents(create_fetches_df(spark, make_fetch("a"), make_fetch("b", None)))
    )
    return table


def get_local_path(table: DatedTable) -> Path:
    return Path(table.path.removeprefix("file:"))


ORPHAN_FILES = {
    "_temporary/0/fetch_date=2025-03-01/part-dead": 100,
    "_temporary/0/_temporary/attempt_1/part-empty": 0,
    ".spark-staging-7/fetch_date=2025-03-09/part-dead": 30,
    "fetch_date=2025-03-01/part-empty": 0,
    "fetch_date=2025-03-01/_temporary/0": None,
    "fetch_date=2025-03-02": None,
    "fetch_date=2025-03-03/part-empty": 0,
    "fetch_date=2025-03-03/_temporary/0/part-dead": 5,
}


def test_cleanup_restores_table_directory_and_is_idempotent(spark, table, workspace):
    def get_table_state():
        layout = collect_tuples(folder_layout(spark, table.path))
        return list_local_entries(get_local_path(table)), data_files(table.path), layout

    initial_state = get_table_state()
    create_files(get_local_path(table), ORPHAN_FILES)
    assert set(
        collect_tuples(
            remove_orphan_files(table, workspace.remove, ZERO_RETENTION).drop(
                "modified_at"
            )
        )
    ) == {
        ("_temporary", "scratch_folder", 2, 100),
        (".spark-staging-7", "scratch_folder", 1, 30),
        ("fetch_date=2025-03-01/part-empty", "empty_file", 1, 0),
        ("fetch_date=2025-03-01/_temporary", "scratch_folder", 0, 0),
        ("fetch_date=2025-03-02", "empty_date", 0, 0),
        ("fetch_date=2025-03-03", "empty_date", 2, 5),
    }
    assert get_table_state() == initial_state
    assert not collect_tuples(remove_orphan_files(table, pytest.fail, ZERO_RETENTION))


def test_interrupted_cleanup_completes_on_retry(table, workspace, monkeypatch):
    initial_entries = list_local_entries(get_local_path(table))
    create_files(get_local_path(table), ORPHAN_FILES)
    inject_failure_once(monkeypatch, workspace, "remove", on_call=3)
    with pytest.raises(Stop):
        remove_orphan_files(table, workspace.remove, ZERO_RETENTION)
    assert remove_orphan_files(table, workspace.remove, ZERO_RETENTION).count() == 4
    assert list_local_entries(get_local_path(table)) == initial_entries


def test_unrecognised_files_are_not_treated_as_orphans(spark, table):
    table.append(documents(create_fetches_df(spark, make_fetch("c"))), "load")
    create_files(
        get_local_path(table),
        {"fetch_date=2025-03-04/notes": 0, "my_temporary/x": 1, "_temporary": 3},
    )
    assert not collect_tuples(find_orphan_files(table, ZERO_RETENTION))


def test_cleanup_removes_emptied_partition_and_keeps_nonempty_partition_with_marker(
    table, workspace
):
    table.replace_dates(table.read([]), ["2025-03-01"])
    create_files(
        get_local_path(table), {"fetch_date=__HIVE_DEFAULT_PARTITION__/_SUCCESS": 0}
    )
    assert collect_multiset(
        remove_orphan_files(table, workspace.remove, ZERO_RETENTION), "path"
    ) == {"fetch_date=2025-03-01": 1}
    assert collect_multiset(table.read(), "doc_id") == {"b": 1}


def test_staging_directory_with_recent_writes_is_retained(table):
    create_files(
        get_local_path(table),
        {"_temporary/0/part-new": 1, ".spark-staging-1/part-old": 1},
    )
    last_week = time.time() - 7 * 86_400
    for name in (
        "_temporary",
        "_temporary/0",
        ".spark-staging-1",
        ".spark-staging-1/part-old",
    ):
        os.utime(get_local_path(table) / name, (last_week, last_week))
    assert collect_multiset(find_orphan_files(table), "path") == {".spark-staging-1": 1}
