"""Idempotent maintenance operations that modify only the affected partitions of a table."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions.times import utc_date
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.operators.joins import lookup_join
from crawlprep.reports.layout import TARGET_FILE_BYTES, date_layout, target_file_count
from crawlprep.storage.dated import (
    FILE_SLOT,
    DatedTable,
    cluster_by_date,
    partition_key,
    collect_partition_keys,
)
from crawlprep.storage.workspace import Workspace

GONE_STATUSES = (404, 410)


def backfill(
    table: DatedTable, documents: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite partitions ``start_date`` to ``end_date``, inclusive, from ``documents``.

    Partitions in the range with no matching documents are left empty.
    """
    in_range_df = documents.filter(F.col("fetch_date").between(start_date, end_date))
    table.replace_dates(
        cluster_by_date(in_range_df), table.keys_between(start_date, end_date)
    )


def find_gone_pages(checks: DataFrame) -> DataFrame:
    """Return each ``url`` whose latest checks were all 404 or 410, with their UTC date as ``gone_on``."""
    is_not_gone = ~status_code(checks).isin(*GONE_STATUSES).eqNullSafe(True)
    statuses_df = checks.select(
        "url", fetch_time(checks).alias("at"), is_not_gone.alias("answered")
    )
    latest_df = (
        statuses_df.dropna(subset=["url", "at"])
        .groupBy("url")
        .agg(F.max(F.struct("at", "answered")).alias("check"))
    )
    return latest_df.filter(~F.col("check.answered")).select(
        "url", utc_date("check.at").alias("gone_on")
    )


def remove_gone_pages(table: DatedTable, checks: DataFrame) -> list[str]:
    """Delete documents of gone pages whose ``fetch_date`` is null or before ``gone_on``.

    Affected partitions are found by scanning only URLs and dates. Only those partitions are
    rewritten, and their keys are returned.
    """
    table.settle()
    is_outdated = F.col("gone_on").isNotNull() & (
        F.col("fetch_date").isNull() | (F.col("fetch_date") < F.col("gone_on"))
    )
    with Workspace(table.spark, "gone") as workspace:
        gone_df = workspace.save(find_gone_pages(checks))
        matched_df = lookup_join(
            table.read().select("url", "fetch_date"), gone_df, "url", "inner"
        )
        deletes_df = workspace.save(matched_df.filter(is_outdated).distinct())
        keys = collect_partition_keys(deletes_df)
        if keys:
            joined_df = lookup_join(
                table.read(keys), deletes_df.select("url", "gone_on").distinct(), "url"
            )
            table.rewrite_dates(joined_df.filter(~is_outdated).drop("gone_on"), keys)
    return keys


def compact(table: DatedTable, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions that have more files than their size requires.

    Returns each partition's ``data_files`` and ``size_bytes`` before compaction. Large partitions
    are split across one task per output file.
    """
    table.settle()
    layout_df = Workspace(table.spark, "compaction").save(date_layout(table))
    # One row per date partition, so this is small enough to collect and broadcast.
    fragmented_df = layout_df.withColumn(
        "_files", target_file_count("size_bytes", target_file_bytes)
    ).filter(F.col("data_files") > F.col("_files"))
    plan = fragmented_df.select(partition_key().alias("key"), "_files").collect()
    if not plan:
        return layout_df

    keys = [row.key for row in plan]
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    slot_offset = F.sum("_files").over(Window.orderBy("fetch_date")) - F.col("_files")
    offsets_df = fragmented_df.select(
        partition_key().alias("_key"), "_files", slot_offset.alias("_first")
    )
    joined_df = table.read(keys, _place=position_hash).join(
        F.broadcast(offsets_df), partition_key() == F.col("_key")
    )
    file_slot = F.col("_first") + F.pmod("_place", "_files")
    output_df = joined_df.select(*table.schema.names, file_slot.alias(FILE_SLOT))
    table.rewrite_dates(output_df, keys, tasks=sum(row._files for row in plan))
    return layout_df


def find_expired_partitions(table: DatedTable, cutoff: date) -> list[str]:
    """Return the partition keys before ``cutoff``. The null-date partition never expires."""
    return table.keys_between(None, cutoff - timedelta(days=1))


def expire_partitions(
    table: DatedTable, cutoff: date, remove_folder: Callable[[str], None]
) -> DataFrame:
    """Apply a retention cutoff and return each partition's document counts before and after.

    The library only deletes directories it created, so the caller supplies ``remove_folder``,
    which is called once for each expired partition directory.
    """
    table.settle()

    def count_by_date(column_name: str) -> DataFrame:
        return (
            table.read()
            .groupBy(partition_key().alias("key"))
            .agg(F.count("*").alias(column_name))
        )

    workspace = Workspace(table.spark, "retention")
    counts_before = workspace.save(count_by_date("documents_before"))
    expired_keys = find_expired_partitions(table, cutoff)
    for key in expired_keys:
        remove_folder(table.folder(key))
    counts_after = workspace.save(count_by_date("documents_after"))
    return counts_before.join(counts_after, "key", "left").select(
        F.col("key").try_cast("date").alias("fetch_date"),
        F.col("key").isin(expired_keys).alias("expired"),
        "documents_before",
        F.zeroifnull("documents_after").alias("documents_after"),
    )
