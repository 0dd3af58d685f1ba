"""Streaming runs that replay the crawl in micro-batches, restarting after the first batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlprep.plans.curation import rejected_attempts, rules_with_attempt_limit
from crawlprep.sources.fetches import read_table
from crawlprep.storage.dated import DatedTable
from crawlprep.storage.workspace import Workspace
from crawlprep.streaming import curation, gone_alerts, monitors
from crawlprep.streaming.playback import Playback, replay_with_restart


def _create_playback(workspace: Workspace, data_dir: str, table_name: str) -> Playback:
    return Playback.of_rows(
        workspace, read_table(workspace.spark, data_dir, table_name)
    )


def _run_table_stream(
    spark: SparkSession,
    data_dir: str,
    open_table: Callable,
    job: Callable[..., StreamingQuery],
) -> DataFrame:
    """Stream the main crawl through ``job`` and return the final contents of its sink table."""
    workspace = Workspace(spark, job.__name__)
    fetches = _create_playback(workspace, data_dir, "fetches")
    table = open_table(spark, workspace.path("table"))
    replay_with_restart(
        lambda: job(fetches.stream, table, workspace.path("checkpoint")), fetches
    )
    return table.read()


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main curation job as a stream and return the published documents."""
    workspace = Workspace(spark, "stream-curate")
    fetches = _create_playback(workspace, data_dir, "fetches")
    table = DatedTable(spark, workspace.path("documents"))
    paths = [workspace.path(name) for name in ("quarantine", "checkpoint")]
    replay_with_restart(
        lambda: curation.curate_stream(fetches.stream, table, *paths), fetches
    )
    return table.read()


def _run_ingestion(spark: SparkSession, data_dir: str, **options) -> Workspace:
    workspace = Workspace(spark, "stream-intake")
    files = Playback.of_lines(workspace, read_table(spark, data_dir, "fetch_lines"))
    table = DatedTable(spark, workspace.path("documents"))
    paths = [
        workspace.path(name)
        for name in ("quarantine", "broken", "accounts", "checkpoint")
    ]
    replay_with_restart(
        lambda: curation.ingest_jsonl(files.stream, table, *paths, **options), files
    )
    return workspace


def stream_jsonl_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by outcome for each ingested JSONL file."""
    return curation.read_file_audits(
        spark, _run_ingestion(spark, data_dir).path("accounts")
    )


def stream_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSONL files with a rule on the declared field ``attempt`` and return rejected lines.

    ``headers`` is not declared: each micro-batch infers it from its own rejected lines.
    """
    options = {"rules": rules_with_attempt_limit(), "extra_fields": "attempt bigint"}
    return rejected_attempts(
        spark, _run_ingestion(spark, data_dir, **options).path("quarantine")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records, deduplicated within and across micro-batches."""
    records = _run_table_stream(
        spark, data_dir, curation.record_table, curation.publish_each_record_once
    )
    return records.select(
        "doc_id", "url", "fetch_timestamp", "fetch_date", "content_hash"
    )


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of valid, invalid, dropped and very late fetches."""
    return _run_table_stream(
        spark, data_dir, monitors.hourly_table, monitors.track_hourly_quality
    )


def stream_url_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count, latest status and latest valid content hash for each URL."""
    return _run_table_stream(
        spark, data_dir, monitors.url_table, monitors.track_url_status
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's crawl sessions with their attempt and valid row counts."""
    return _run_table_stream(
        spark, data_dir, monitors.visit_table, monitors.track_visits
    )


def stream_gone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HEAD checks that got a 404 or 410 within two weeks of a valid fetch of the URL."""
    workspace = Workspace(spark, "stream-gone")
    fetches, checks = (
        _create_playback(workspace, data_dir, name)
        for name in ("fetches", "head_checks")
    )
    alerts = gone_alerts.open_alert_table(spark, workspace.path("alerts"))
    paths = [workspace.path(name) for name in ("timeline", "checkpoint")]
    replay_with_restart(
        lambda: gone_alerts.monitor_gone_pages(
            fetches.stream, checks.stream, alerts, *paths
        ),
        fetches,
        checks,
    )
    return alerts.read()
