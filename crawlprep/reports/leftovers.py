"""Find leftovers from failed jobs in a listing of output directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.paths import base_name, is_data_file
from crawlprep.operators.joins import lookup_join
from crawlprep.storage.dated import PARTITION_PREFIX

# Staging directories for uncommitted output from Hadoop's committer and Spark's dynamic overwrite.
_TEMP_DIR_PATTERN = r"_temporary|\.spark-staging-[^/]*"


def _path_to_first_match(segment_pattern: str) -> Column:
    """Return the path prefix ending at the first segment matching ``segment_pattern``, or null."""
    pattern = rf"(?s)\A(.*?(?<![^/])(?:{segment_pattern}))(?:/|\z)"
    return F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))


def find_leftover_paths(
    listing: DataFrame, zero_row_partitions: Sequence[str] = ()
) -> DataFrame:
    """Return each recursively deletable ``path`` with its ``kind``, file count, size and mtime.

    ``listing`` must be unique on ``path`` and have ``is_dir``, ``size_bytes`` and ``modified_at``.
    The kinds are ``scratch_folder`` for a temporary directory, ``empty_file`` for a zero-byte data
    file, and ``empty_date`` for a date partition containing only those and ``_SUCCESS``. Any other
    file, such as a note, prevents its partition from being deleted. Data files in the partition
    directories listed in ``zero_row_partitions`` are treated as empty.

    The returned paths are never nested, so they can be deleted in any order.
    """
    is_dir, path = F.col("is_dir"), F.col("path")

    def find_enclosing_dir(segment_pattern: str) -> Column:
        prefix = _path_to_first_match(segment_pattern)
        return F.when(is_dir | (prefix != path), prefix)

    entries = listing.withColumns(
        {
            "scratch": find_enclosing_dir(_TEMP_DIR_PATTERN),
            "date": find_enclosing_dir(f"{PARTITION_PREFIX}[^/]*"),
        }
    )
    temp_dir = F.col("scratch")
    date_dir = F.col("date")
    in_temp_dir = F.length(temp_dir) < F.length(date_dir)
    entries = entries.withColumn(
        "date", F.when(~in_temp_dir.eqNullSafe(True), date_dir)
    )

    has_no_rows = (F.col("size_bytes") == 0) | date_dir.isin(
        list(zero_row_partitions)
    ).eqNullSafe(True)
    is_empty = ~is_dir & is_data_file(path) & has_no_rows
    is_deletable = (
        is_dir | is_empty | temp_dir.isNotNull() | (base_name(path) == "_SUCCESS")
    )
    empty_partitions = (
        entries.filter(date_dir.isNotNull())
        .groupBy("date")
        .agg(F.every(is_deletable).alias("is_empty_date"))
        .filter("is_empty_date")
    )

    def build_leftover(kind: str, leftover_path: Column) -> Column:
        return F.struct(leftover_path.alias("path"), F.lit(kind).alias("kind"))

    leftover = (
        F.when(F.col("is_empty_date"), build_leftover("empty_date", date_dir))
        .when(temp_dir.isNotNull(), build_leftover("scratch_folder", temp_dir))
        .when(is_empty, build_leftover("empty_file", path))
    )
    return (
        lookup_join(entries.filter(is_deletable), empty_partitions, "date")
        .withColumn("leftover", leftover)
        .filter(F.col("leftover").isNotNull())
        .groupBy("leftover.path", "leftover.kind")
        .agg(
            F.count_if(~is_dir).alias("files"),
            F.sum(F.when(is_dir, 0).otherwise(F.col("size_bytes"))).alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )
