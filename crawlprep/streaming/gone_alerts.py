"""Alerts for pages that disappear soon after publication, based on the fetch and check streams.

A stream-stream join would pair every check of a URL with every fetch of it and, without a
watermark, keep both sides in executor state indefinitely. Instead, documents and failed checks
are stored in separate tables. A new document is matched only against its URL's few failed checks
in the next two weeks, and a new failed check only against its URL's documents from the previous
two weeks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from crawlprep.functions.text import is_blank
from crawlprep.functions.times import micros_between, utc_date
from crawlprep.jobs.maintenance import GONE_STATUSES
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.operators.enrich import get_valid_rows
from crawlprep.operators.joins import semi_join
from crawlprep.operators.ordered import running_max, scan_groups
from crawlprep.schema import build_schema
from crawlprep.storage import files
from crawlprep.storage.dated import DatedTable, cluster_by_date, collect_partition_keys
from crawlprep.storage.keyed import KeyedTable
from crawlprep.storage.workspace import Workspace
from crawlprep.streaming.batches import start_foreach_batch

ALERT_WINDOW = timedelta(days=14)

_TIMELINE_SCHEMA = build_schema(
    url=StringType(), at=TimestampType(), is_gone=BooleanType(), fetch_date=DateType()
)
_ALERT_SCHEMA = build_schema(
    url=StringType(), checked_at=TimestampType(), last_valid_at=TimestampType()
)


def open_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of alerts per URL and check. A late fetch can only advance ``last_valid_at``."""

    def merge_alerts(alerts: DataFrame) -> DataFrame:
        last_valid_at = F.max("last_valid_at").alias("last_valid_at")
        return alerts.groupBy("url", "checked_at").agg(last_valid_at)

    return KeyedTable(spark, path, _ALERT_SCHEMA, merge_alerts)


def build_url_timeline(fetches: DataFrame, checks: DataFrame) -> DataFrame:
    """Combine valid fetches and checks with a gone status into timestamped events per URL."""
    published_events = get_valid_rows(fetches).select(
        "url", F.col("fetched_at").alias("at"), F.lit(False).alias("is_gone")
    )
    gone_events = checks.filter(
        status_code(checks).isin(*GONE_STATUSES) & ~is_blank("url")
    ).select("url", fetch_time(checks), F.lit(True))
    events = published_events.union(gone_events).filter(F.col("at").isNotNull())
    return events.withColumn("fetch_date", utc_date("at"))


def detect_alerts(timeline: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the failed checks that follow a valid fetch of their URL within the alert window."""
    events = timeline.groupBy("url", "at").agg(
        F.bool_or("is_gone").alias("gone"),
        F.bool_or(~F.col("is_gone")).alias("published"),
    )
    running_aggs = {
        "last_valid_at": running_max(F.when(F.col("published"), F.col("at")))
    }
    is_recent = micros_between("last_valid_at", "at") <= ALERT_WINDOW // timedelta(
        microseconds=1
    )
    return (
        scan_groups(events, ["url"], ["at"], earlier=running_aggs, workspace=workspace)
        .filter(F.col("gone") & is_recent)
        .select("url", F.col("at").alias("checked_at"), "last_valid_at")
    )


def monitor_gone_pages(
    fetches: DataFrame,
    checks: DataFrame,
    alert_table: KeyedTable,
    timeline_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert alerts into an :func:`open_alert_table` table. Events may arrive in any order."""
    spark = fetches.sparkSession
    window_days = ALERT_WINDOW.days
    published_table, gone_table = (
        DatedTable(spark, files.join(timeline_path, name), _TIMELINE_SCHEMA)
        for name in ("published", "gone")
    )

    def read_matching_events(
        events: DataFrame, table: DatedTable, offset_days: int
    ) -> DataFrame:
        dates = F.explode(
            F.sequence("fetch_date", F.date_add("fetch_date", offset_days))
        )
        window_dates = (
            events.select("fetch_date").distinct().select(dates.alias("fetch_date"))
        )
        return semi_join(
            table.read(collect_partition_keys(window_dates)), events.select("url")
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with Workspace(spark, "gone-alerts") as workspace:
            new_events = workspace.save(batch_df.distinct())
            new_documents = new_events.filter("NOT is_gone")
            new_checks = new_events.filter("is_gone")
            timeline = new_events.unionByName(
                read_matching_events(new_documents, gone_table, window_days)
            ).unionByName(
                read_matching_events(new_checks, published_table, -window_days)
            )
            alert_table.upsert(detect_alerts(timeline, workspace), load_id)
            published_table.append(cluster_by_date(new_documents), load_id)
            gone_table.append(cluster_by_date(new_checks), load_id)

    return start_foreach_batch(
        build_url_timeline(fetches, checks), checkpoint, process_batch, trigger_interval
    )
