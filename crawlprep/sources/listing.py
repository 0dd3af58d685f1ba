"""Recursive directory listings as DataFrames."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from crawlprep.functions.paths import base_name
from crawlprep.schema import create_literal_df, build_schema
from crawlprep.storage import files
from crawlprep.storage.workspace import Workspace

FILES_SCHEMA = build_schema(
    path=StringType(), size_bytes=LongType(), modified_at=TimestampType()
)
ENTRIES_SCHEMA = build_schema(
    path=StringType(),
    is_dir=BooleanType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
)

# A task descends into subdirectories until its cost is equivalent to listing this many entries.
ENTRIES_PER_TASK = 20_000
_ENTRIES_PER_REQUEST = 100


def list_entries(
    spark: SparkSession, directory: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list entries with relative ``path``, ``is_dir``, ``size_bytes``, ``modified_at``.

    Unlike :func:`list_files`, this includes empty directories, empty files, marker files and
    leftover temporary files; only Hadoop's hidden checksum files are excluded. The listing is
    computed eagerly and materialized.

    Executors traverse the tree breadth-first using Arrow file systems. Directories that exceed a
    task's budget are redistributed across all tasks in the next pass. A small tree therefore takes
    one pass, and a large subtree is parallelized regardless of its depth.
    """
    if not files.exists(spark, directory):
        return create_literal_df(spark, ENTRIES_SCHEMA)
    walk = _make_directory_walker(
        files.to_arrow_uri(spark, directory), entries_per_task
    )
    workspace = Workspace(spark, "listing")
    listings = []
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    is_pending = F.col("is_dir").isNull()
    while True:
        observation = Observation()
        entries_df = pending_dirs.mapInArrow(walk, ENTRIES_SCHEMA)
        listings.append(
            workspace.save(
                entries_df.observe(observation, F.count_if(is_pending).alias("folders"))
            )
        )
        if not (pending_count := observation.get["folders"]):
            break
        num_partitions = min(pending_count, 4 * spark.sparkContext.defaultParallelism)
        pending_dirs = (
            listings[-1].where(is_pending).select("path").repartition(num_partitions)
        )
    return reduce(DataFrame.union, listings).where(
        ~is_pending & ~base_name("path").like(".%.crc")
    )


def _make_directory_walker(root: str, entries_per_task: int) -> Callable:
    """Build a ``mapInArrow`` function that yields entries, plus path-only rows for unvisited dirs."""
    schema = to_arrow_schema(ENTRIES_SCHEMA)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        pending_dirs = deque(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        remaining_assigned, cost = len(pending_dirs), 0
        while pending_dirs and (remaining_assigned > 0 or cost < entries_per_task):
            parent = pending_dirs.popleft()
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{parent}", allow_not_found=True)
            )
            remaining_assigned = remaining_assigned - 1
            cost = cost + _ENTRIES_PER_REQUEST + len(entries)
            paths = [parent + entry.base_name for entry in entries]
            is_dir = [entry.type == fs.FileType.Directory for entry in entries]
            sizes = [entry.size or 0 for entry in entries]
            mtimes = [entry.mtime_ns and entry.mtime_ns // 1_000 for entry in entries]
            pending_dirs.extend(
                f"{path}/" for path, descend in zip(paths, is_dir) if descend
            )
            yield pa.record_batch([paths, is_dir, sizes, mtimes], schema)
        yield pa.RecordBatch.from_pylist(
            [{"path": path} for path in pending_dirs], schema
        )

    return walk


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the files visible to readers, with relative ``path``, ``size_bytes``, ``modified_at``.

    Spark lists large directories on the cluster without opening any files. Marker files, checksum
    files and empty files are excluded. The result is empty if the directory does not exist.
    """
    if not files.exists(spark, directory):
        return create_literal_df(spark, FILES_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    relative_path = F.substr(
        "path", F.lit(len(files.join(files.qualify_path(spark, directory), "")) + 1)
    )
    listing = files_df.select(relative_path, "length", "modificationTime").toDF(
        *FILES_SCHEMA.names
    )
    # Spark plans tasks as if it had to read the files, which would mean one task per large file.
    return listing.coalesce(spark.sparkContext.defaultParallelism)
