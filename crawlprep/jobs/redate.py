"""Move documents with a null or implausible fetch date to their delivery date's partition.

Published rows do not record their source delivery, and identical rows may come from different
deliveries. The job therefore reconciles stored and expected row counts per document and date. It
only moves rows from a date with a surplus to a date with a deficit, so it is idempotent and never
restores deleted rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions.text import fingerprint
from crawlprep.functions.times import parse_timestamp, utc_date
from crawlprep.operators.joins import lookup_join, semi_join
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.storage.dated import DatedTable, cluster_by_date, partition_key
from crawlprep.storage.workspace import Workspace

MAX_DAYS_OFF = 31


@dataclass(frozen=True)
class RedateSummary:
    """The partitions that rows were moved out of, and the number of rows moved."""

    rewritten_dates: list[str]
    moved_rows: int


def corrected_fetch_date(
    delivered_df: DataFrame, max_days_off: int = MAX_DAYS_OFF
) -> Column:
    """Return ``fetch_date``, falling back to the UTC date of ``delivered_at``.

    The fallback applies when the delivery date is known and ``fetch_date`` is null or more than
    ``max_days_off`` days from it.
    """
    delivery_date = utc_date(
        parse_timestamp("delivered_at", delivered_df.schema["delivered_at"].dataType)
    )
    is_within_tolerance = F.abs(F.datediff("fetch_date", delivery_date)) <= max_days_off
    return F.when(
        delivery_date.isNull() | is_within_tolerance, F.col("fetch_date")
    ).otherwise(delivery_date)


def redate(
    table: DatedTable, delivered_df: DataFrame, max_days_off: int = MAX_DAYS_OFF
) -> RedateSummary:
    """Apply :func:`corrected_fetch_date` to stored documents, leaving other columns unchanged.

    ``delivered_df`` holds the documents as published plus ``delivered_at``, as returned by
    :func:`~crawlprep.operators.enrich.get_valid_rows`. Moves are planned on row fingerprints.
    Partitions that lose rows are rewritten; those that only gain rows are appended to. An
    interrupted move is completed by the next call or by any other write to the table.
    """
    table.settle()
    document_key = fingerprint("doc_id", "url", "content_hash").alias("document")
    row_id = fingerprint("_metadata.file_path", "_metadata.row_index")
    with Workspace(table.spark, "redate") as workspace:
        expected_date = corrected_fetch_date(delivered_df, max_days_off).alias("due_on")
        expected_df = workspace.save(
            delivered_df.select(document_key, "fetch_date", expected_date)
        )
        misdated_df = expected_df.filter("NOT fetch_date <=> due_on").select("document")
        misdated_df = workspace.save(misdated_df.distinct())
        stored_df = table.read(_place=row_id).select(
            document_key, "fetch_date", "_place"
        )
        stored_df = workspace.save(semi_join(stored_df, misdated_df))
        quotas_df = workspace.save(
            _compute_move_quotas(stored_df, semi_join(expected_df, misdated_df))
        )
        moves_df = workspace.save(_plan_moves(stored_df, quotas_df, workspace))
        # One row per date partition, so this is small enough to collect.
        move_counts = dict(moves_df.groupBy(partition_key()).count().collect())
        keys = sorted(move_counts)
        if keys:
            df = lookup_join(
                table.read(keys, _place=row_id), moves_df.drop("fetch_date"), "_place"
            )
            df = df.withColumn("fetch_date", F.coalesce("_moves_to", "fetch_date"))
            df = cluster_by_date(df.drop("_place", "_moves_to"))
            table.split_dates(df, keys, ~partition_key().isin(keys))
    return RedateSummary(keys, sum(move_counts.values()))


def _document_date_key() -> Column:
    """Build a composite join key from the document fingerprint and the partition key."""
    return F.concat("document", partition_key().cast("binary")).alias("slot")


def _compute_move_quotas(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Compute how many surplus rows to move out of each ``slot`` (document and date), and where.

    A document's surplus rows and its missing rows are each numbered in date order. ``spare`` is
    the slot's surplus row count and ``first`` is its starting offset. ``targets`` lists each date
    with a deficit, along with its exclusive ``end`` offset.
    """
    one = F.lit(1)
    move_flag = (~F.col("fetch_date").eqNullSafe(F.col("due_on"))).cast("int")
    deltas_df = (
        stored_df.select("document", "fetch_date", one, F.lit(0), F.lit(0))
        .union(expected_df.select("document", "due_on", -one, F.lit(0), move_flag))
        .union(
            expected_df.filter(move_flag == 1).select(
                "document", "fetch_date", F.lit(0), one, F.lit(0)
            )
        )
        .toDF("document", "fetch_date", "surplus", "leaving", "arriving")
    )
    balances_df = deltas_df.groupBy("document", "fetch_date").agg(
        F.greatest(F.least(F.sum("surplus"), F.sum("leaving")), F.lit(0)).alias(
            "spare"
        ),
        F.greatest(F.least(-F.sum("surplus"), F.sum("arriving")), F.lit(0)).alias(
            "lacking"
        ),
    )
    # Aggregation leaves one row per document and date, so duplicates cannot skew the window.
    running_window = Window.partitionBy("document").orderBy("fetch_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target = F.when(F.col("lacking") > 0, F.struct("fetch_date", "end"))
    return (
        balances_df.filter("spare > 0 OR lacking > 0")
        .withColumn("first", F.sum("spare").over(running_window) - F.col("spare"))
        .withColumn("end", F.sum("lacking").over(running_window))
        .withColumn("targets", F.collect_list(target).over(full_window))
        .filter("spare > 0")
        .select(_document_date_key(), "spare", "first", "targets")
    )


def _plan_moves(
    stored_df: DataFrame, quotas_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the id (``_place``), ``fetch_date`` and target date (``_moves_to``) of rows to move."""
    candidates_df = semi_join(
        stored_df.select(_document_date_key(), "fetch_date", "_place"),
        quotas_df.select("slot"),
    )
    numbered_df = scan_groups(
        candidates_df,
        ["slot"],
        ["_place"],
        earlier={"number": total(F.lit(1))},
        workspace=workspace,
    )
    estimated_bytes = quotas_df.agg(F.sum(96 + 32 * F.size("targets"))).first()[0] or 0
    remaining_targets = F.filter(
        "targets", lambda t: t["end"] > F.col("first") + F.col("number")
    )
    return (
        lookup_join(numbered_df, quotas_df, "slot", "inner", estimated_bytes)
        .filter("number < spare")
        .select(
            "_place",
            "fetch_date",
            F.get(remaining_targets, 0)["fetch_date"].alias("_moves_to"),
        )
        .dropna(subset="_moves_to")
    )
