"""Storage layout reports for output directories: file counts, partition counts and sizes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.functions import ColumnOrName, as_column
from crawlprep.functions.paths import (
    base_name,
    is_data_file,
    parent,
    self_and_ancestors,
    strip_trailing_slashes,
)
from crawlprep.sources.listing import list_entries, list_files
from crawlprep.storage.dated import DatedTable

SMALL_FILE_BYTES = 16 * 2**20
TARGET_FILE_BYTES = 128 * 2**20


def target_file_count(
    size_bytes: ColumnOrName, file_bytes: int = TARGET_FILE_BYTES
) -> Column:
    """Return the number of target-size files needed to hold ``size_bytes``, at least one."""
    return F.greatest(F.ceil(as_column(size_bytes) / file_bytes), F.lit(1))


def folder_layout(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row with ``partition_dirs``, ``part_files`` and ``size_bytes`` for a directory.

    The totals include empty subdirectories, empty files and leftovers from failed jobs.
    A missing or empty directory returns zeros.
    """
    is_dir = F.col("is_dir")
    return list_entries(spark, directory).agg(
        F.count_if(is_dir & base_name("path").contains("=")).alias("partition_dirs"),
        F.count_if(~is_dir & is_data_file("path")).alias("part_files"),
        F.zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
    )


def date_layout(table: DatedTable) -> DataFrame:
    """Return ``data_files`` and ``size_bytes`` for each date partition of a table."""
    partition_value = F.substring_index(parent("path"), "=", -1)
    return (
        list_files(table.spark, table.path)
        .filter(is_data_file("path"))
        .groupBy(partition_value.try_cast("date").alias("fetch_date"))
        .agg(F.count("*").alias("data_files"), F.sum("size_bytes").alias("size_bytes"))
    )


def deduplicate_listing(listing: DataFrame) -> DataFrame:
    """Deduplicate a storage listing, since paginated listings often repeat entries."""
    return listing.select("path", "is_dir", "size_bytes").distinct()


def _sum_descendants(
    roots: DataFrame, listing: DataFrame, **metrics: Column
) -> DataFrame:
    """Add to each ``root`` the sums of ``metrics`` over its descendants at any depth.

    Entries are summed per directory and rolled up to all ancestors. Matching them to the roots is
    then an equi-join on unique keys instead of a cross join with a prefix filter.
    """
    per_directory = (
        deduplicate_listing(listing.filter(F.col("path").contains("/")))
        .groupBy(parent("path").alias("folder"))
        .agg(
            *[
                F.sum(metric.cast("bigint")).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )
    per_root = (
        per_directory.withColumn("root", F.explode(self_and_ancestors("folder")))
        .groupBy("root")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    return roots.join(per_root, "root", "left").fillna(0, list(metrics))


def listing_layout(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute layout metrics for each output directory in ``runs`` from one recursive listing."""
    is_dir = F.col("is_dir")
    return _sum_descendants(
        runs.select(strip_trailing_slashes("output_path").alias("root")).distinct(),
        listing,
        part_files=~is_dir & is_data_file("path"),
        partition_dirs=is_dir & base_name("path").contains("="),
        size_bytes=F.when(~is_dir, F.col("size_bytes")),
    )


def output_health(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile each output directory with the metrics recorded by its latest run.

    ``status`` is ``missing`` if there are no files, ``unfinished`` if ``_SUCCESS`` is absent, and
    otherwise ``as_written`` or ``changed``. ``leftover_bytes`` is temporary data from failed jobs.
    """
    run_metrics = F.struct(
        "timestamp_utc",
        F.col("run_id").alias("last_run_id"),
        F.col("output_files_count").alias("recorded_files"),
        F.col("output_size_bytes").alias("recorded_bytes"),
    )
    roots = (
        runs.groupBy(strip_trailing_slashes("output_path").alias("root"))
        .agg(F.max(run_metrics).alias("run"))
        .select("root", "run.last_run_id", "run.recorded_files", "run.recorded_bytes")
    )
    files = listing.filter(~F.col("is_dir"))
    size = F.col("size_bytes")
    is_leftover = F.col("path").contains("/_temporary/")
    is_data = ~is_leftover & is_data_file("path")
    root_metrics = _sum_descendants(
        roots,
        files,
        files=F.lit(1),
        data_files=is_data,
        data_bytes=F.when(is_data, size),
        leftover_bytes=F.when(is_leftover, size),
    )
    success_markers = files.filter(F.col("path").endswith("/_SUCCESS")).select(
        parent("path").alias("root"), F.lit(True).alias("finished")
    )
    matches_recorded = (F.col("data_files") == F.col("recorded_files")) & (
        F.col("data_bytes") == F.col("recorded_bytes")
    )
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.col("finished").isNull(), "unfinished")
        .when(matches_recorded, "as_written")
        .otherwise("changed")
    )
    joined = root_metrics.join(success_markers.distinct(), "root", "left")
    return joined.withColumn("status", status).drop("files", "finished")


def small_files(listing: DataFrame) -> DataFrame:
    """Count small data files per directory and flag the directories that need compaction."""
    return (
        deduplicate_listing(listing.filter(~F.col("is_dir") & is_data_file("path")))
        .groupBy(parent("path").alias("folder"))
        .agg(
            F.count("*").alias("data_files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
        )
        .withColumn("target_files", target_file_count("size_bytes"))
        .withColumn("needs_compaction", F.col("data_files") > F.col("target_files"))
    )
