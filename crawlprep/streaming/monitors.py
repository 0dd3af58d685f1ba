"""Streaming views of a crawl: hourly quality, per-URL state and per-site visits.

Each view is a keyed table with a commutative and associative merge, so the result does not
depend on late-arriving rows or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from crawlprep.functions import ColumnOrName
from crawlprep.functions.text import is_blank
from crawlprep.functions.times import (
    SECONDS_PER_DAY,
    micros_between,
    period_number,
    period_start,
)
from crawlprep.operators.columns import status_code
from crawlprep.operators.enrich import with_outcome
from crawlprep.schema import build_schema
from crawlprep.settings import override_shuffle_partitions
from crawlprep.storage.keyed import KeyedTable
from crawlprep.streaming.batches import start_foreach_batch

LATE_AFTER_SECONDS = SECONDS_PER_DAY
VISIT_GAP_SECONDS = 30 * 60

# Keep this low: every state partition writes files in every batch, and the state is small
# (fewer than 9,000 hourly keys per year).
_HOURLY_STATE_PARTITIONS = 4
_HOURLY_COUNT_COLUMNS = ("valid_rows", "invalid_rows", "dropped_rows", "late_rows")
_HOURLY_SCHEMA = build_schema(
    hour_start=TimestampType(), **dict.fromkeys(_HOURLY_COUNT_COLUMNS, LongType())
)
_URL_SCHEMA = build_schema(
    url=StringType(),
    attempts=LongType(),
    last_fetched_at=TimestampType(),
    last_status=LongType(),
    last_valid_at=TimestampType(),
    last_hash=StringType(),
)
_VISIT_SCHEMA = build_schema(
    site_id=LongType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    attempts=LongType(),
    valid_rows=LongType(),
)


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of counts per fetch hour. Counts only increase, so merges keep the maximum."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *[F.max(c).alias(c) for c in _HOURLY_COUNT_COLUMNS]
        )

    return KeyedTable(spark, path, _HOURLY_SCHEMA, merge_counts, max_updates=0)


def track_hourly_quality(
    fetches: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update an :func:`hourly_table`, counting rows delivered over a day late separately.

    The number of distinct hours stays small, so the running counts live in Spark's state store.
    """
    lag_micros = micros_between("fetched_at", "delivered_at")
    is_late = (lag_micros > LATE_AFTER_SECONDS * 10**6).eqNullSafe(True)
    is_ok = F.col("is_ok")
    is_valid = F.col("is_valid")
    hourly_counts = (
        with_outcome(fetches)
        .groupBy(period_start("fetched_at", 3_600).alias("hour_start"))
        .agg(
            F.count_if(~is_late & is_valid).alias("valid_rows"),
            F.count_if(~is_late & is_ok & ~is_valid).alias("invalid_rows"),
            F.count_if(~is_late & ~is_ok).alias("dropped_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        # Omit the load ID so replays are never skipped: Spark only commits its state when the
        # batch is consumed.
        table.upsert(batch_df)

    with override_shuffle_partitions(fetches.sparkSession, _HOURLY_STATE_PARTITIONS):
        return start_foreach_batch(
            hourly_counts, checkpoint, upsert_batch, trigger_interval, "update"
        )


def merge_url_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per URL, breaking timestamp ties by greatest status and hash."""
    merged_df = states.groupBy("url").agg(
        F.sum("attempts").alias("attempts"),
        F.max(F.struct("last_fetched_at", "last_status")).alias("answer"),
        F.max(F.struct("last_valid_at", "last_hash")).alias("content"),
    )
    return merged_df.select("url", "attempts", "answer.*", "content.*")


def url_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each URL's attempt count, latest status and latest valid content hash."""
    return KeyedTable(spark, path, _URL_SCHEMA, merge_url_states, key="url")


def track_url_status(
    fetches: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update a :func:`url_table` from the fetches that have a URL and a timestamp."""
    states = (
        with_outcome(fetches)
        .filter(~is_blank("url") & F.col("fetched_at").isNotNull())
        .select(
            "url",
            F.lit(1).alias("attempts"),
            F.col("fetched_at").alias("last_fetched_at"),
            status_code(fetches).alias("last_status"),
            F.when(F.col("is_valid"), F.col("fetched_at")).alias("last_valid_at"),
            F.col("content_hash").alias("last_hash"),
        )
    )
    return start_foreach_batch(states, checkpoint, table.upsert, trigger_interval)


def merge_visits(spans: DataFrame) -> DataFrame:
    """Sessionize each site's spans, merging those that are at most 30 minutes apart.

    Spans that start in the same 30-minute bucket always belong to the same visit and are
    pre-aggregated, so the window sees at most 48 rows per site per day, even for hot sites.
    """

    def aggregate_spans(df: DataFrame, group_key: ColumnOrName) -> DataFrame:
        return df.groupBy("site_id", group_key).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("valid_rows").alias("valid_rows"),
        )

    bucketed_df = aggregate_spans(spans, period_number("started_at", VISIT_GAP_SECONDS))
    site_window = Window.partitionBy("site_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = bucketed_df.withColumn("gap", micros_between(prev_max_end, "started_at"))
    visit_id = F.count_if(F.col("gap") > VISIT_GAP_SECONDS * 10**6).over(site_window)
    return aggregate_spans(gaps_df.withColumn("visit", visit_id), "visit").drop("visit")


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of visits per site, including ongoing ones, with attempt and valid counts."""
    return KeyedTable(spark, path, _VISIT_SCHEMA, merge_visits)


def track_visits(
    fetches: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update a :func:`visit_table`. A late fetch may extend a visit or merge two visits."""
    spans = (
        with_outcome(fetches)
        .dropna(subset=["site_id", "fetched_at"])
        .select(
            "site_id",
            F.col("fetched_at").alias("started_at"),
            F.col("fetched_at").alias("ended_at"),
            F.lit(1).alias("attempts"),
            F.col("is_valid").cast("int").alias("valid_rows"),
        )
    )
    return start_foreach_batch(spans, checkpoint, table.upsert, trigger_interval)
