"""Repair a corrupted document table without its raw input.

The domain, length, hash and validation result are derived from a row's URL and text, so they can
be recomputed. The text cannot, so it is trusted only if it matches the stored length or hash.
Rows whose text, id or URL is unrecoverable are quarantined unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from crawlprep.functions.text import content_hash, is_blank, normalize_whitespace
from crawlprep.functions.urls import domain
from crawlprep.jobs.curate import require_disjoint_paths
from crawlprep.operators.validate import Rule, error_codes
from crawlprep.reports.audit import get_violation_conditions
from crawlprep.storage import files
from crawlprep.storage.dated import DatedTable, partition_key

REPAIR_ERRORS_COLUMN = "repair_errors"


@dataclass(frozen=True)
class RepairSummary:
    """The rewritten partitions and the counts of repaired and quarantined rows."""

    rewritten_dates: list[str]
    mended_rows: int
    quarantined_rows: int


def unrepairable_reasons() -> Column:
    """Return the error codes that make a stored document unrepairable; empty if there are none."""
    length_matches = F.col("content_length") == F.length("text")
    is_text_verified = length_matches | (F.col("content_hash") == content_hash())
    return error_codes(
        [
            Rule("doc_id_missing", is_blank("doc_id")),
            Rule("url_missing", is_blank("url")),
            Rule("text_empty", ~F.col("text").rlike(r"\S").eqNullSafe(True)),
            Rule("text_unverified", ~is_text_verified.eqNullSafe(True)),
        ]
    )


def repair_documents(documents: DataFrame) -> DataFrame:
    """Add ``repair_errors`` and recompute the derived columns of rows with no such errors.

    Valid rows, unrepairable rows and columns outside the published schema are left unchanged.
    """

    def update_if_repairable(**updates: Column) -> dict[str, Column]:
        is_repairable = F.size(REPAIR_ERRORS_COLUMN) == 0
        return {
            name: F.when(is_repairable, value).otherwise(F.col(name))
            for name, value in updates.items()
        }

    normalized_cols = update_if_repairable(text=normalize_whitespace("text"))
    derived_cols = update_if_repairable(
        domain=domain(),
        content_length=F.length("text"),
        content_hash=content_hash(),
        is_valid=F.lit(True),
        validation_errors=F.array().cast("array<string>"),
    )
    return (
        documents.withColumn(REPAIR_ERRORS_COLUMN, unrepairable_reasons())
        .withColumns(normalized_cols)
        .withColumns(derived_cols)
    )


def repair_table(table: DatedTable, quarantine_path: str) -> RepairSummary:
    """Repair the table in place and append unrepairable rows to ``quarantine_path``.

    A single scan, which shuffles only counts, finds the corrupted partitions. Only those are
    reread and rewritten, without a shuffle. Moving rows out is a single table operation: if it is
    interrupted, the next call or any other write completes it without losing or duplicating rows.
    Quarantined rows use the document schema, so do not reuse the main job's quarantine path.
    """
    require_disjoint_paths(table.spark, [table.path, quarantine_path], kept=[])
    table.settle()
    # Unrepairable rows also violate an audit constraint, so this filter finds all corrupted rows.
    corrupted_df = table.read().filter(F.greatest(*get_violation_conditions().values()))
    # One row per date partition, so this is small enough to collect.
    partition_stats = (
        corrupted_df.groupBy(partition_key().alias("key"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.size(unrepairable_reasons()) > 0).alias("lost"),
        )
        .collect()
    )
    keys = sorted(row.key for row in partition_stats)
    unrepairable_count = sum(row.lost for row in partition_stats)
    if keys:
        table.split_dates(
            repair_documents(table.read(keys)),
            keys,
            F.size(REPAIR_ERRORS_COLUMN) > 0,
            quarantine_path,
        )
    return RepairSummary(
        keys,
        sum(row.rows for row in partition_stats) - unrepairable_count,
        unrepairable_count,
    )


def read_unrepairable_rows(table: DatedTable, quarantine_path: str) -> DataFrame:
    """Read the rows quarantined by repairs of the table; empty if no repair found corruption."""
    schema = StructType(
        [*table.schema, StructField(REPAIR_ERRORS_COLUMN, ArrayType(StringType()))]
    )
    paths = [quarantine_path] if files.exists(table.spark, quarantine_path) else []
    return table.spark.read.schema(schema).parquet(*paths)
