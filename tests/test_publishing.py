"""Test that the main job reads all files, counts rows without caching and protects published data."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from crawlprep import (
    DatedTable,
    GateFailed,
    Releases,
    RowCounts,
    Rule,
    curate,
    documents,
    publish,
    read_fetches,
    read_quarantine,
    standard_rules,
)
from crawlprep.storage import files
from crawlprep.storage.journal import Journal
from crawlprep.storage.summaries import read_summaries
from tests.helpers import (
    Stop,
    collect_multiset,
    data_files,
    make_fetch,
    create_fetches_df,
    create_df,
    get_physical_plan,
    inject_failure_once,
)


class PublishHarness:
    """Publish test runs, each identified by a name, to a table and its quarantine."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.table = DatedTable(spark, f"{folder}/t/out")
        self.quarantine = f"{folder}/q/rejected"
        self.releases = Releases(spark, self.table.path)

    def run(self, run_name: str, **options) -> RowCounts:
        rows = (
            make_fetch(run_name, f"2025-03-{len(run_name):02d}"),
            make_fetch(None, url=run_name),
            make_fetch(status=404),
        )
        crawl_df = create_fetches_df(self.spark, *rows).withColumn(
            f"only_in_{run_name}", F.lit(1)
        )
        return publish(crawl_df, self.table.path, self.quarantine, **options)

    def published(self) -> str:
        """Assert that both outputs come from the same run and return its name."""
        [run_name] = collect_multiset(self.table.read(), "doc_id").elements()
        rejected_df = read_quarantine(self.spark, self.quarantine)
        assert collect_multiset(rejected_df, "url", f"only_in_{run_name}") == {
            (run_name, 1): 1
        }
        return run_name


@pytest.fixture
def outputs(spark, tmp_path):
    return PublishHarness(spark, tmp_path)


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of every DataFrame written as Parquet."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize("mode", ["baseline", "tuned"])
def test_status_filter_is_pushed_down_and_nothing_is_cached(
    spark, data_dir, tmp_path, written_plans, mode
):
    source = f"{data_dir}/fetches.parquet"
    summary = curate(
        spark, source, f"{tmp_path}/t", f"{tmp_path}/q", mode=mode, repartition=4
    )
    assert summary.input_rows == spark.read.parquet(source).count()
    table_plan, quarantine_plan = written_plans
    for plan in written_plans:
        assert "EqualTo(http_status,200)" in plan and plan.count("FileScan") == 1
        assert "InMemoryTableScan" not in plan
    assert (
        table_plan.count("regexp_replace(CASE WHEN") == table_plan.count("sha2(") == 1
    )
    assert "regexp_replace" not in quarantine_plan.split("CollectMetrics")[1]
    assert "Exchange" not in table_plan.split("CollectMetrics")[0]
    assert ("Exchange" in table_plan) == (mode == "tuned")


@pytest.mark.parametrize("is_columnar", [True, False])
@pytest.mark.parametrize("repartition", [None, 3])
def test_row_counts_match_across_counting_strategies(outputs, is_columnar, repartition):
    counts = outputs.run("a", is_columnar=is_columnar, repartition=repartition)
    assert counts == RowCounts(3, 1, 1, 0)


def test_input_without_rejected_rows_is_read_once(spark, tmp_path, written_plans):
    create_fetches_df(spark, make_fetch(), make_fetch(status=500)).write.json(
        f"{tmp_path}/in"
    )
    curate(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/q")
    assert [plan.count("from_json") for plan in written_plans] == [1, 0]
    assert len(read_quarantine(spark, f"{tmp_path}/q").columns) == 16


def test_failed_write_task_preserves_published_data_and_records_no_run(
    spark, outputs, tmp_path
):
    outputs.run("old")
    crawl_df = create_fetches_df(spark, *(make_fetch(f"d{n}") for n in range(40)))
    crawl_df.repartition(4).write.parquet(f"{tmp_path}/in.parquet")
    mtimes_before = data_files(tmp_path)
    failing_expr = F.when(
        F.col("doc_id") == "d39", F.raise_error("disk full")
    ).otherwise(False)
    rules = [*standard_rules(), Rule("never", failing_expr)]
    with pytest.raises(Exception, match="disk full"):
        curate(
            spark,
            f"{tmp_path}/in.parquet",
            outputs.table.path,
            outputs.quarantine,
            rules=rules,
        )
    assert outputs.published() == "old"
    assert mtimes_before.items() <= data_files(tmp_path).items()
    assert len(outputs.releases.runs()) == 1
    assert read_summaries(spark, outputs.table.path + "_runs").count() == 0


@pytest.mark.parametrize("last_write", ["documents", "quarantine"])
def test_published_data_stays_readable_during_writes(outputs, last_write):
    def check_and_interrupt(output_name: str) -> None:
        assert outputs.published() == "old"
        if output_name == last_write:
            raise Stop

    outputs.run("old")
    mtimes_before = data_files(outputs.folder)
    with pytest.raises(Stop):
        outputs.run("newer", after_write=check_and_interrupt)
    assert data_files(outputs.folder) == mtimes_before


def test_quality_gate_also_runs_between_writes_and_swap(outputs):
    outputs.run("old")
    with pytest.raises(GateFailed):
        outputs.run("newer", rules=[Rule("doc_id_missing", F.lit(False))])
    assert outputs.published() == "old"


def test_missing_doc_id_rule_fails_quality_gate_before_any_write(
    outputs, written_plans
):
    with pytest.raises(GateFailed):
        outputs.run("a", rules=standard_rules()[1:])
    assert not written_plans


def test_run_is_not_published_if_input_changes_between_passes(spark, outputs, tmp_path):
    outputs.run("old")
    source = tmp_path / "in.jsonl"
    source.write_text(create_fetches_df(spark, make_fetch(" ")).toJSON().first())

    def fill_blank_doc_id(_: str) -> None:
        source.write_text(source.read_text().replace('" "', '"d"'))

    with pytest.raises(RuntimeError, match="changed during the run"):
        curate(
            spark,
            str(source),
            outputs.table.path,
            outputs.quarantine,
            after_write=fill_blank_doc_id,
        )
    assert outputs.published() == "old"


FAILURE_POINTS = [
    *((files, "move_to_new", call_number) for call_number in range(1, 5)),
    (Journal, "finish", 1),
]


@pytest.mark.parametrize(
    "step", FAILURE_POINTS, ids=lambda step: f"{step[1]}-{step[2]}"
)
def test_swap_and_rollback_recover_from_failure_at_any_step(
    spark, outputs, monkeypatch, step
):
    outputs.run("old")
    mtimes_before = data_files(outputs.table.path), data_files(outputs.quarantine)
    inject_failure_once(monkeypatch, *step)
    with pytest.raises(Stop):
        outputs.run("newer")
    outputs.table.append(documents(create_fetches_df(spark)), "nothing")
    assert outputs.published() == "newer"

    run_id = outputs.releases.runs()[-1]
    inject_failure_once(monkeypatch, *step)
    with pytest.raises(Stop):
        outputs.releases.roll_back(run_id)
    for _ in range(2):
        assert not outputs.releases.roll_back(run_id)
        assert (
            data_files(outputs.table.path),
            data_files(outputs.quarantine),
        ) == mtimes_before
    assert outputs.published() == "old"


def test_read_during_swap_raises_instead_of_returning_empty(outputs, monkeypatch):
    outputs.run("old")
    inject_failure_once(monkeypatch, files, "move_to_new", 2)
    with pytest.raises(Stop):
        outputs.run("newer")
    for read in (outputs.table.read, outputs.table.keys):
        with pytest.raises(RuntimeError, match="is being swapped"):
            read()
    outputs.run("newest")
    assert outputs.published() == "newest"


def test_runs_roll_back_in_reverse_order_until_table_is_empty(outputs):
    for run_name in ("a", "bb", "ccc"):
        outputs.run(run_name)
    first_run_id, second_run_id, third_run_id = outputs.releases.runs()
    with pytest.raises(ValueError, match="not the published run"):
        outputs.releases.roll_back(second_run_id)
    assert outputs.releases.roll_back(third_run_id) and outputs.published() == "bb"
    outputs.run("dddd")
    for run_name in ("bb", "a"):
        outputs.releases.roll_back(outputs.releases.runs()[-1])
        assert outputs.published() == run_name
    outputs.releases.roll_back(first_run_id)
    assert outputs.table.read().count() == 0 and not Path(outputs.quarantine).exists()


def test_latest_run_can_be_rolled_back_after_deleting_retired_folders(outputs):
    for run_name in ("a", "bb", "ccc"):
        outputs.run(run_name)
    orphaned_staging_dir = Path(
        outputs.table.path + "_versions/000004-0123456789abcdef/new"
    )
    orphaned_staging_dir.mkdir(parents=True)
    retired_folders = outputs.releases.retired_folders(keep=1)
    assert len(retired_folders) == 5
    for folder in retired_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    outputs.releases.roll_back(outputs.releases.runs()[-1])
    with pytest.raises(FileNotFoundError, match="is gone"):
        outputs.releases.roll_back(outputs.releases.runs()[-1])
    assert outputs.published() == "bb"


def test_files_with_different_content_columns_are_all_published(spark, tmp_path):
    source = f"{tmp_path}/in.parquet"
    create_fetches_df(spark, make_fetch("html")).drop("raw_text").write.parquet(source)
    plain_text_df = create_fetches_df(spark, make_fetch("text", raw_text="plain")).drop(
        "raw_html"
    )
    plain_text_df.write.parquet(source, mode="append")
    curate(spark, source, f"{tmp_path}/out")
    published_df = DatedTable(spark, f"{tmp_path}/out").read()
    assert collect_multiset(published_df, "doc_id", "text") == {
        ("html", "hello"): 1,
        ("text", "plain"): 1,
    }


def test_schema_merge_preserves_values_with_conflicting_column_types(spark, tmp_path):
    noon = datetime(2025, 3, 3, 12)
    deliveries = {
        "string, string, bigint, int, string": ("a", "2025-03-01", 200, 1, "x"),
        "bigint, bigint, string, double, array<int>": (
            7,
            1_740_900_000,
            " 200 ",
            0.5,
            [1],
        ),
        "string, timestamp, int, bigint, timestamp": ("c", noon, 200, 2, noon),
    }
    column_names = "doc_id", "fetch_timestamp", "http_status", "n", "note"
    source = f"{tmp_path}/é %.parquet"
    for worker, (column_types, row) in enumerate(deliveries.items()):
        delivery_df = create_df(
            spark,
            [row],
            ", ".join(map(" ".join, zip(column_names, column_types.split(", ")))),
        )
        placeholder_columns = dict.fromkeys(
            ("url", "content_type", "raw_text"), F.lit("x")
        )
        delivery_df.withColumns(placeholder_columns).write.parquet(
            f"{source}/worker={worker}"
        )
    merged_df = read_fetches(spark, source)
    assert collect_multiset(merged_df, "worker", "n", "note") == {
        (0, 1.0, "x"): 1,
        (1, 0.5, "[1]"): 1,
        (2, 2.0, "2025-03-03T12:00:00"): 1,
    }
    assert collect_multiset(documents(merged_df), "doc_id", "fetch_date") == {
        (doc_id, date(2025, 3, day)): 1 for day, doc_id in enumerate("a7c", 1)
    }
