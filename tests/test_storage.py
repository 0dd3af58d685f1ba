import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlprep import DatedTable, documents
from crawlprep.reports.history import version_history
from crawlprep.reports.links import identity_groups
from crawlprep.schema import DOCUMENT_SCHEMA
from crawlprep.storage.appends import append_once
from crawlprep.storage.dated import cluster_by_date
from crawlprep.storage.journal import Journal
from crawlprep.storage.keyed import KeyedTable
from crawlprep.storage.workspace import shared_folder
from tests.helpers import (
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    create_df,
)


@pytest.fixture
def rows(spark):
    """Return rows with duplicates, whose exact counts a resumed append must preserve."""
    return create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 3)], "v string, p int"
    )


def test_append_is_idempotent_per_load_id(spark, rows, tmp_path):
    was_appended = [
        append_once(rows, str(tmp_path), load_id, ["p"])
        for load_id in ("a", "a", "a-1")
    ]
    assert was_appended == [True, False, True]
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(
        rows.union(rows)
    )


@pytest.mark.parametrize("lost", [[], ["p=2"], ["p=1", "p=2", "p=3"]])
def test_append_recovers_from_partial_commit(spark, rows, tmp_path, lost):
    append_once(rows, str(tmp_path), "a-1", ["p"])
    append_once(rows, str(tmp_path), "a", ["p"])
    (tmp_path / "_appends" / "a.done").unlink()
    for partition_dir in lost:
        for part_file in (tmp_path / partition_dir).glob("part-a.-*"):
            part_file.unlink()
    assert append_once(rows, str(tmp_path), "a", ["p"])
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(
        rows.union(rows)
    )


def test_resumed_append_restores_many_duplicates_with_any_column_type(spark, tmp_path):
    df = spark.range(25_003).select(
        F.create_map(F.lit("attempt"), F.col("id") < 2).alias("extra.fields"),
        F.timestamp_micros((F.col("id") == 0).cast("int")).alias("at"),
    )
    append_once(df.limit(1).union(df.offset(25_000)), str(tmp_path), "a")
    (tmp_path / "_appends" / "a.done").unlink()
    append_once(df, str(tmp_path), "a")
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(df)


def test_append_does_not_commit_task_output_from_failed_job(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "source"))
    stale_task_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_202503010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "source", stale_task_dir)
    append_once(rows, str(tmp_path / "table"), "a")
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "table"))
    ) == collect_multiset(rows)


def test_append_rejects_path_traversal_in_load_id(rows, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        append_once(rows, str(tmp_path), "../a")


def test_journal_treats_truncated_entry_as_not_started(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "kind")
    journal.begin("whole", size=1)
    (tmp_path / "_kind" / "open" / "torn.begun").write_text('{"si')
    assert journal.unfinished() == {"whole": {"size": 1}}
    journal.finish("whole")
    assert (journal.unfinished(), journal.details("whole")) == ({}, {"size": 1})
    assert [path.name for path in (tmp_path / "_kind" / "open").glob("*.begun")] == [
        "torn.begun"
    ]


def test_read_range_prunes_date_partitions(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    days = ["2025-03-01", "2025-03-02", "2025-03-03", "2025-03-04", None]
    table.replace_all(
        documents(
            create_fetches_df(spark, *(make_fetch(str(day), day) for day in days))
        )
    )
    range_df = table.read_range(date(2025, 3, 2), date(2025, 3, 3))
    assert collect_multiset(range_df, "doc_id") == {"2025-03-02": 1, "2025-03-03": 1}
    assert {path.split("/")[-2][-10:] for path in range_df.inputFiles()} == set(
        days[1:3]
    )
    empty_df = table.read_range(date(2024, 1, 1), date(2024, 1, 2))
    assert (empty_df.dtypes, empty_df.count()) == (range_df.dtypes, 0)
    assert range_df.columns == DOCUMENT_SCHEMA.names


def test_large_date_partition_is_split_across_write_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    single_date_df = spark.range(40_000, numPartitions=8).select(
        F.lit(date(2025, 3, 12)).alias("fetch_date"),
        F.sha2(F.col("id").cast("string"), 256),
    )
    cluster_by_date(single_date_df, 48).write.partitionBy("fetch_date").parquet(
        f"{tmp_path}/table"
    )
    assert len(data_files(tmp_path)) >= 4


def sums(spark, path, max_updates, key=None):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    schema = StructType.fromDDL("k int, n bigint")
    return KeyedTable(spark, str(path), schema, sum_by_key, max_updates, key)


@pytest.mark.parametrize("max_updates", [0, 2])
def test_keyed_table_merges_across_compactions_and_skips_duplicate_batches(
    spark, tmp_path, max_updates
):
    table = sums(spark, tmp_path, max_updates)
    assert table.read().count() == 0
    for batch in range(7):
        update_df = create_df(spark, [(0, 1), (0, 1), (batch + 1, 5)], table.schema)
        table.upsert(update_df, f"batch-{batch}")
        table.upsert(update_df, f"batch-{batch}")
    assert collect_multiset(table.read()) == dict.fromkeys(
        [(0, 14), *[(k, 5) for k in range(1, 8)]], 1
    )
    assert 0 < len(list(tmp_path.glob("run-*"))) <= 2 * (max_updates + 2)


@pytest.mark.parametrize("max_updates", [0, 2])
def test_keyed_table_is_unchanged_by_failed_upsert(spark, tmp_path, max_updates):
    table = sums(spark, tmp_path, max_updates)
    update_df = create_df(spark, [(0, 1)], table.schema)
    table.upsert(update_df, "first")
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            update_df.withColumn("n", F.raise_error("made-up failure").cast("int")),
            "second",
        )
    (tmp_path / "_version-0").write_text('{"number": 2, "si')
    assert collect_multiset(table.read()) == {(0, 1): 1}
    table.upsert(update_df, "second")
    assert collect_multiset(table.read()) == {(0, 2): 1}


def test_keyed_table_compacts_only_similarly_sized_runs(spark, tmp_path):
    table = sums(spark, tmp_path, 15, key="k")
    table.upsert(
        spark.range(20_000).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    )
    base_mtimes = data_files(tmp_path)
    for _ in range(6):
        table.upsert(create_df(spark, [(7, 1), (None, 1)], table.schema))
    assert base_mtimes.items() <= data_files(tmp_path).items()
    assert (
        len({path.split("/")[-2] for path in table.read_unmerged().inputFiles()}) <= 4
    )
    assert collect_multiset(table.read().filter("n > 1")) == {(7, 7): 1, (None, 6): 1}
    assert table.read().count() == 20_001


@pytest.mark.parametrize("report", [version_history, identity_groups])
def test_report_cleans_up_intermediate_files(spark, report, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "crawlprep.storage.workspace.shared_folder", lambda _: f"file:{tmp_path}"
    )
    linked_fetches = [
        make_fetch(f"d{n // 2}", url=f"u{(n + 1) // 2}") for n in range(9)
    ]
    result_df = report(create_fetches_df(spark, *linked_fetches))
    (remaining_dir,) = (tmp_path / "crawlprep").iterdir()
    assert len(data_files(remaining_dir)) == len(result_df.inputFiles()) > 0


def test_workspace_rejects_removal_outside_its_root(spark, workspace, tmp_path):
    assert workspace.root.startswith(shared_folder(spark))
    for external_path in (
        str(tmp_path),
        workspace.path(".."),
        workspace.root + "-other",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(external_path)
    assert tmp_path.exists()


def test_shared_folder_is_created_without_modifying_local_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(folder.removeprefix("file:")).is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///scratch"
