"""Pipelines that run the main curation job and return its output, read back from storage."""

import math
from contextlib import suppress
from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType

from crawlprep.functions.times import utc_date
from crawlprep.jobs import compare
from crawlprep.jobs.curate import curate, publish
from crawlprep.jobs.feeds import curate_feeds
from crawlprep.operators.columns import fetch_time
from crawlprep.operators.enrich import documents
from crawlprep.operators.screening import GateFailed
from crawlprep.operators.validate import Rule, standard_rules
from crawlprep.reports.inputs import infer_json_schema
from crawlprep.reports.layout import folder_layout
from crawlprep.schema import FETCH_SCHEMA, create_literal_df, build_schema
from crawlprep.sources import jsonl
from crawlprep.sources.fetches import read_table, table_path
from crawlprep.sources.synthetic import resolve_row_count, write_corpus
from crawlprep.storage.dated import DatedTable
from crawlprep.storage.quarantine import read_quarantine
from crawlprep.storage.releases import Releases
from crawlprep.storage.summaries import RunSummary, read_summaries
from crawlprep.storage.workspace import Workspace

CORPUS_START = datetime(2025, 3, 1)
CORPUS_HOSTS = 5
MAX_ATTEMPTS = 2

_GATE_SCHEMA = build_schema(
    rule_set=StringType(),
    input_rows=LongType(),
    output_rows=LongType(),
    invalid_rows=LongType(),
    null_doc_ids=LongType(),
    passed=BooleanType(),
)


class RunStopped(Exception):
    """Raised to simulate a crash and exercise failure recovery."""


def _run_curation(workspace: Workspace, input_path: str, **options) -> RunSummary:
    options.setdefault("quarantine_path", workspace.path("quarantine"))
    output_path = workspace.path("documents")
    summary_path = workspace.path("runs")
    return curate(
        workspace.spark, input_path, output_path, summary_path=summary_path, **options
    )


def _published(workspace: Workspace) -> DataFrame:
    return DatedTable(workspace.spark, workspace.path("documents")).read()


def _read_quarantine(workspace: Workspace) -> DataFrame:
    return workspace.spark.read.parquet(workspace.path("quarantine"))


def _curate_into_workspace(
    spark: SparkSession, data_dir: str, table: str, **options
) -> Workspace:
    workspace = Workspace(spark, table)
    _run_curation(workspace, table_path(data_dir, table), **options)
    return workspace


def _write_jsonl_files(workspace: Workspace, data_dir: str) -> str:
    """Write the raw lines in ``fetch_lines`` to text files unchanged and return their path."""
    path = workspace.path("drops")
    read_table(workspace.spark, data_dir, "fetch_lines").select("line").write.text(path)
    return path


def _sum_per_date(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum their numeric columns by ``fetch_date``; missing ones count as 0."""
    combined_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    metric_cols = [name for name in combined_df.columns if name != "fetch_date"]
    return combined_df.groupBy("fetch_date").agg(
        *[F.zeroifnull(F.sum(c)).alias(c) for c in metric_cols]
    )


def _simulate_crash(written: str) -> None:
    raise RunStopped(f"after the {written}")


def _summarize_outputs_per_date(workspace: Workspace) -> DataFrame:
    return _sum_per_date(
        _published(workspace).select(
            "fetch_date",
            F.lit(1).alias("documents"),
            F.col("content_length").alias("total_length"),
        ),
        _read_quarantine(workspace).select("fetch_date", F.lit(1).alias("quarantined")),
    )


def curate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the main crawl in baseline mode and return the published documents."""
    return _published(_curate_into_workspace(spark, data_dir, "fetches"))


def curate_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the main crawl in tuned mode, which writes the same documents in few files per date."""
    tuning_options = {"mode": "tuned", "shuffle_partitions": 48, "repartition": 48}
    return _published(
        _curate_into_workspace(spark, data_dir, "fetches", **tuning_options)
    )


def curate_html_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate an HTML-only feed with the quarantine disabled."""
    return _published(
        _curate_into_workspace(spark, data_dir, "refetches", quarantine_path=None)
    )


def curate_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate a text-only feed with numeric IDs, epoch timestamps and string statuses."""
    return _published(_curate_into_workspace(spark, data_dir, "text_fetches"))


def curate_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate JSONL files with malformed lines and schema drift."""
    workspace = Workspace(spark, "jsonl")
    _run_curation(workspace, _write_jsonl_files(workspace, data_dir))
    return _published(workspace)


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSONL files into the standard columns and flag malformed lines."""
    return jsonl.scan_jsonl(
        spark, _write_jsonl_files(Workspace(spark, "jsonl"), data_dir)
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main crawl's rejected fetches with their raw columns and error codes."""
    return _read_quarantine(_curate_into_workspace(spark, data_dir, "fetches"))


def infer_jsonl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every JSONL field, including nested fields, across all lines."""
    return infer_json_schema(read_table(spark, data_dir, "fetch_lines"))


def rules_with_attempt_limit() -> list[Rule]:
    """Return the standard rules plus a limit on the crawler-specific ``attempt`` field."""
    return [
        *standard_rules(),
        Rule("too_many_attempts", F.col("attempt") > MAX_ATTEMPTS),
    ]


def rejected_attempts(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the quarantined records with ``attempt`` and two nested fields of ``headers``."""
    schema_ddl = """doc_id string, url string, attempt bigint,
        headers struct<etag string, vary array<string>>, validation_errors array<string>"""
    rejected_df = read_quarantine(spark, quarantine_path, schema_ddl)
    return rejected_df.select(
        "doc_id", "url", "attempt", "headers.*", "validation_errors"
    )


def quarantine_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected JSONL records after adding a rule on the crawler's ``attempt`` field.

    That field and two nested fields of ``headers`` are read back from the quarantine. None is
    declared to the job, and each is null if no record contains it.
    """
    workspace = Workspace(spark, "jsonl")
    _run_curation(
        workspace,
        _write_jsonl_files(workspace, data_dir),
        rules=rules_with_attempt_limit(),
    )
    return rejected_attempts(spark, workspace.path("quarantine"))


def curate_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate three feeds with different schemas in one run and return totals per date."""
    workspace = Workspace(spark, "mixed")
    _run_curation(workspace, table_path(data_dir, "{fetches,refetches,text_fetches}"))
    return _summarize_outputs_per_date(workspace)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary of a baseline run, which ignores ``repartition``."""
    workspace = _curate_into_workspace(
        spark, data_dir, "fetches", shuffle_partitions=200, repartition=48
    )
    return read_summaries(spark, workspace.path("runs"))


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both modes on the main crawl and report their counts, files, timings and differences."""
    workspace = Workspace(spark, "modes")
    return compare.compare_modes(spark, table_path(data_dir, "fetches"), workspace.root)


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart and return per-date totals after the recrawl overwrites both outputs.

    The recrawl run is interrupted between its two writes and then restarted.
    """
    workspace = _curate_into_workspace(spark, data_dir, "fetches")
    with suppress(RunStopped):
        _run_curation(
            workspace, table_path(data_dir, "refetches"), after_write=_simulate_crash
        )
    _run_curation(workspace, table_path(data_dir, "refetches"))
    return _summarize_outputs_per_date(workspace)


def roll_back_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and a rollback, and return totals of both outputs by stage and date.

    The stages are the initial run (``first``), a recrawl run that crashes between its writes
    (``failed``), its retry (``second``) and the rollback to the initial run (``restored``).
    """
    workspace = _curate_into_workspace(spark, data_dir, "fetches")
    releases = Releases(spark, workspace.path("documents"))

    def save_snapshot(stage: str) -> DataFrame:
        totals_df = _summarize_outputs_per_date(workspace)
        return workspace.save(totals_df.select(F.lit(stage).alias("stage"), "*"))

    snapshots = [save_snapshot("first")]
    with suppress(RunStopped):
        _run_curation(
            workspace, table_path(data_dir, "refetches"), after_write=_simulate_crash
        )
    snapshots.append(save_snapshot("failed"))
    _run_curation(workspace, table_path(data_dir, "refetches"))
    snapshots.append(save_snapshot("second"))
    releases.roll_back(releases.runs()[-1])
    return reduce(DataFrame.union, [*snapshots, save_snapshot("restored")])


def count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for a run with the standard rules and a run whose rules allow null IDs.

    Both runs target the same table. A run that fails the quality gate leaves it unchanged.
    """
    fetches = read_table(spark, data_dir, "fetches")
    output_path = Workspace(spark, "gate").path("documents")
    rule_sets = {
        "default": standard_rules(),
        "no_id_rule": [
            rule for rule in standard_rules() if rule.code != "doc_id_missing"
        ],
    }
    records = []
    for name, rules in rule_sets.items():
        try:
            counts = publish(fetches, output_path, rules=rules)
        except GateFailed as exc:
            counts = exc.counts
        records.append(
            {"rule_set": name, **asdict(counts), "passed": not counts.violations()}
        )
    return create_literal_df(spark, _GATE_SCHEMA, records)


def output_layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition, data file and byte counts for a written table and a missing one."""
    workspace = Workspace(spark, "layout")
    table = DatedTable(spark, workspace.path("written"))
    table.replace_all(documents(read_table(spark, data_dir, "fetches")))
    written_df, missing_df = (
        folder_layout(spark, workspace.path(target)).select(
            F.lit(target).alias("target"), "*"
        )
        for target in ("written", "missing")
    )
    return written_df.union(missing_df)


def curate_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four feeds to one table and return its totals per date."""
    workspace = Workspace(spark, "feeds")
    feed_paths = {
        name: table_path(data_dir, name)
        for name in ("fetches", "refetches", "text_fetches")
    }
    feed_paths["fetch_lines"] = _write_jsonl_files(workspace, data_dir)
    curate_feeds(
        spark, feed_paths, workspace.path("documents"), workspace.path("quarantine"), 48
    )
    return (
        _published(workspace)
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("documents"),
            F.sum("content_length").alias("total_length"),
            F.count_distinct("doc_id").alias("distinct_ids"),
        )
    )


def _write_corpus(workspace: Workspace, data_dir: str, num_rows: int) -> DataFrame:
    """Write synthetic fetches for the first hosts by ``site_id`` to ``corpus``; read them back."""
    spark = workspace.spark
    path = workspace.path("corpus")
    sites_df = read_table(spark, data_dir, "sites").dropna(subset="host")
    hosts = [site.host for site in sites_df.orderBy("site_id").take(CORPUS_HOSTS)]
    write_corpus(spark, path, num_rows, hosts, CORPUS_START)
    return spark.read.schema(FETCH_SCHEMA).json(path).drop("raw_text")


def generate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic corpus with a tenth as many rows as the main crawl."""
    num_rows = math.ceil(read_table(spark, data_dir, "fetches").count() / 10)
    return _write_corpus(Workspace(spark, "corpus"), data_dir, num_rows)


def generate_and_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load test and return the generated, published and quarantined row counts per date.

    The target corpus size is one megabyte for every 5,000 rows of the main crawl.
    """
    workspace = Workspace(spark, "load-test")
    target_mb = max(
        1, math.ceil(read_table(spark, data_dir, "fetches").count() / 5_000)
    )
    corpus_df = _write_corpus(
        workspace, data_dir, resolve_row_count(target_mb=target_mb)
    )
    _run_curation(workspace, workspace.path("corpus"))
    one = F.lit(1)
    return _sum_per_date(
        corpus_df.select(
            utc_date(fetch_time(corpus_df)).alias("fetch_date"), one.alias("input_rows")
        ),
        _published(workspace).select("fetch_date", one.alias("documents")),
        _read_quarantine(workspace).select("fetch_date", one.alias("quarantined")),
    )
