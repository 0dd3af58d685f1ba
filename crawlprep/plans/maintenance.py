"""Pipelines that write a document table, run maintenance on it and report the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crawlprep.functions.text import content_hash
from crawlprep.functions.times import utc_date, week_start
from crawlprep.jobs import maintenance, replay
from crawlprep.jobs.curate import publish
from crawlprep.jobs.export import Export
from crawlprep.jobs.latest import open_latest_table, merge_crawl
from crawlprep.jobs.loads import load_delivery
from crawlprep.jobs.redate import redate
from crawlprep.jobs.repair import read_unrepairable_rows, repair_table
from crawlprep.operators.enrich import documents, get_valid_rows
from crawlprep.reports.audit import audit_documents
from crawlprep.reports.layout import date_layout
from crawlprep.schema import create_local_df, build_schema
from crawlprep.sources.fetches import read_table
from crawlprep.storage import files
from crawlprep.storage.appends import source_file_tag
from crawlprep.storage.dated import DatedTable, cluster_by_date, partition_key
from crawlprep.storage.workspace import Workspace

BACKFILL_RANGE = (date(2025, 3, 26), date(2025, 3, 31))
SERVED_WEEK = (date(2025, 3, 10), date(2025, 3, 16))
RETENTION_CUTOFF = date(2025, 3, 15)

_KEY_COLUMNS = ("doc_id", "url", "fetch_date", "content_hash")
_ACTIONS_SCHEMA = build_schema(key=StringType(), action=StringType())


def _create_table(workspace: Workspace) -> DatedTable:
    return DatedTable(workspace.spark, workspace.path("documents"))


def _published(workspace: Workspace, data_dir: str) -> DatedTable:
    table = _create_table(workspace)
    table.replace_all(
        cluster_by_date(documents(read_table(workspace.spark, data_dir, "fetches")))
    )
    return table


def _aggregate_sizes(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("documents"), F.sum("content_length").alias("total_length")
    )


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly deliveries and return totals by delivery week and fetch date.

    The first delivery is submitted twice to exercise idempotency. Rows without a delivery time
    form the last delivery.
    """
    workspace = Workspace(spark, "deliveries")
    fetches = read_table(spark, data_dir, "fetches")
    week = F.coalesce(
        week_start(utc_date("delivered_at")).cast("string"), F.lit("unknown")
    )
    fetches.withColumn("week", week).write.partitionBy("week").parquet(
        workspace.path("inbox")
    )
    delivery_dirs = [
        n for n in files.list_child_names(spark, workspace.path("inbox")) if "=" in n
    ]

    table = _create_table(workspace)
    for name in delivery_dirs[:1] + delivery_dirs:
        delivery_df = spark.read.schema(fetches.schema).parquet(
            workspace.path("inbox", name)
        )
        load_delivery(
            delivery_df, table, workspace.path("quarantine"), name.removeprefix("week=")
        )
    loaded_df = table.read(delivery_week=source_file_tag().try_cast("date"))
    return _aggregate_sizes(loaded_df, "delivery_week", "fetch_date")


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last days of March from the recrawl and return the resulting table."""
    table = _published(Workspace(spark, "backfill"), data_dir)
    recrawl_df = documents(read_table(spark, data_dir, "refetches"))
    maintenance.backfill(table, recrawl_df, *BACKFILL_RANGE)
    return table.read().select(*_KEY_COLUMNS)


def upsert_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the main crawl, then the recrawl, and return the latest version of each document."""
    table = open_latest_table(spark, Workspace(spark, "latest").root)
    for crawl in ("fetches", "refetches"):
        merge_crawl(table, read_table(spark, data_dir, crawl))
    return table.read().drop("domain", "text")


def remove_gone_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete documents whose pages no longer exist and return the remaining documents."""
    table = _published(Workspace(spark, "gone"), data_dir)
    maintenance.remove_gone_pages(table, read_table(spark, data_dir, "head_checks"))
    return table.read().select(*_KEY_COLUMNS)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarantined row after repair, flagged by whether it could be published."""
    workspace = Workspace(spark, "replay")
    table = _create_table(workspace)
    quarantine_path = workspace.path("quarantine")
    publish(read_table(spark, data_dir, "fetches"), table.path, quarantine_path)
    return replay.replay_quarantine(table, quarantine_path).select(
        "doc_id", "url", "content_hash", F.col("is_valid").alias("recovered")
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table written by many tasks and return per-date file counts before and after."""
    table = _create_table(Workspace(spark, "compaction"))
    num_partitions = max(2, spark.sparkContext.defaultParallelism)
    table.replace_all(
        documents(read_table(spark, data_dir, "fetches")).repartition(num_partitions)
    )

    before_df = maintenance.compact(table).toDF(
        "before", "files_before", "bytes_before"
    )
    after_df = date_layout(table).toDF("after", "files_after", "bytes_after")
    return (
        _aggregate_sizes(table.read(), "fetch_date")
        .join(before_df, F.col("fetch_date").eqNullSafe(F.col("before")))
        .join(after_df, F.col("fetch_date").eqNullSafe(F.col("after")))
        .select(
            "fetch_date",
            "documents",
            "total_length",
            "files_before",
            "files_after",
            "bytes_before",
        )
    )


def expire_old_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-date document counts before and after dropping partitions past retention."""
    workspace = Workspace(spark, "retention")
    return maintenance.expire_partitions(
        _published(workspace, data_dir), RETENTION_CUTOFF, workspace.remove
    )


def audit_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invariant violations per date in a table corrupted by faulty tools."""
    return audit_documents(read_table(spark, data_dir, "stored_documents"))


def _build_repaired_table(workspace: Workspace, data_dir: str) -> DatedTable:
    table = _create_table(workspace)
    table.replace_all(read_table(workspace.spark, data_dir, "stored_documents"))
    repair_table(table, workspace.path("quarantine"))
    return table


def repair_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the corrupted table in place and return it without the unrepairable rows."""
    return _build_repaired_table(Workspace(spark, "repair"), data_dir).read()


def rows_beyond_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by the repair, with their stored values and error codes."""
    workspace = Workspace(spark, "repair")
    return read_unrepairable_rows(
        _build_repaired_table(workspace, data_dir), workspace.path("quarantine")
    )


def redate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null or implausible fetch dates with the delivery date and return the table."""
    table = _published(Workspace(spark, "redate"), data_dir)
    redate(table, get_valid_rows(read_table(spark, data_dir, "fetches")))
    return table.read()


def export_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incrementally after a backfill and retention; return each date's action and totals."""
    workspace = Workspace(spark, "export")
    table = _published(workspace, data_dir)
    export = Export(spark, workspace.path("export"))
    export.update(table, workspace.remove)
    recrawl_df = documents(read_table(spark, data_dir, "refetches"))
    maintenance.backfill(table, recrawl_df, *BACKFILL_RANGE)
    for key in maintenance.find_expired_partitions(table, RETENTION_CUTOFF):
        workspace.remove(table.folder(key))
    partition_actions = export.update(table, workspace.remove)

    records = [
        {"key": key, "action": action} for key, action in partition_actions.items()
    ]
    actions_df = create_local_df(spark, _ACTIONS_SCHEMA, records)
    metrics = {
        "documents": F.count("*"),
        "total_length": F.sum(F.length("text")),
        "intact_rows": F.count_if(F.col("content_hash") == content_hash()),
    }
    export_stats = export.read().groupBy(partition_key().alias("key"))
    export_stats = export_stats.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return actions_df.join(export_stats, "key", "full").select(
        F.col("key").try_cast("date").alias("fetch_date"),
        "action",
        *[F.zeroifnull(name).alias(name) for name in metrics],
    )


def audit_after_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invariant violations per date after a typical table lifecycle.

    The lifecycle is two loads, a backfill from the recrawl, a quarantine replay and a compaction.
    """
    workspace = Workspace(spark, "audit")
    table = _create_table(workspace)
    quarantine_path = workspace.path("quarantine")
    fetches = read_table(spark, data_dir, "fetches")
    is_late = (utc_date("delivered_at") >= RETENTION_CUTOFF).eqNullSafe(True)
    load_delivery(fetches.filter(~is_late), table, quarantine_path, "early")
    load_delivery(fetches.filter(is_late), table, quarantine_path, "late")
    recrawl_df = documents(read_table(spark, data_dir, "refetches"))
    maintenance.backfill(table, recrawl_df, *BACKFILL_RANGE)
    replay.replay_quarantine(table, quarantine_path)
    maintenance.compact(table)
    return audit_documents(table.read())


def read_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week of the published table without scanning any other partition."""
    return _published(Workspace(spark, "serving"), data_dir).read_range(*SERVED_WEEK)
