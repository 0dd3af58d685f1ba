"""Clean up orphan files left in a table's directory by failed jobs."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.paths import base_name, is_data_file, parent
from crawlprep.reports.leftovers import find_leftover_paths
from crawlprep.sources.listing import list_entries
from crawlprep.storage import files
from crawlprep.storage.dated import PARTITION_PREFIX, DatedTable, collect_partition_keys
from crawlprep.storage.workspace import Workspace

# Temporary directories modified more recently than this may belong to a running job.
MIN_AGE = timedelta(days=1)


def find_orphan_files(table: DatedTable, min_age: timedelta = MIN_AGE) -> DataFrame:
    """Return orphan files and directories, with paths relative to the table root.

    See :func:`~crawlprep.reports.leftovers.find_leftover_paths`. Partitions emptied by a rewrite
    are treated as having no data. Entries modified within ``min_age`` are skipped. Any
    interrupted write to the table is completed first.
    """
    table.settle()
    entries_df = list_entries(table.spark, table.path)
    orphans_df = find_leftover_paths(
        entries_df, _find_empty_partitions(table, entries_df)
    )
    if min_age:
        orphans_df = orphans_df.filter(
            F.col("modified_at") < datetime.now(timezone.utc) - min_age
        )
    return Workspace(table.spark, "leftovers").save(orphans_df)


def _find_empty_partitions(table: DatedTable, entries_df: DataFrame) -> list[str]:
    """Return the directory names of partitions emptied by a rewrite.

    Emptying a partition writes one data file and a ``_SUCCESS`` marker, so only partitions with
    that layout need to be read.
    """
    candidates_df = (
        entries_df.filter(F.col("path").rlike(f"^{PARTITION_PREFIX}[^/]*/[^/]*$"))
        .groupBy(parent("path").alias("folder"))
        .agg(
            F.bool_or(base_name("path") == "_SUCCESS").alias("is_marked"),
            F.count_if(is_data_file("path") & (F.col("size_bytes") > 0)).alias(
                "data_files"
            ),
        )
        .filter("is_marked AND data_files = 1")
    )
    # One row per date partition, so this is small enough to collect.
    keys = {
        row.folder.removeprefix(PARTITION_PREFIX) for row in candidates_df.collect()
    }
    non_empty_keys = collect_partition_keys(table.read(keys)) if keys else ()
    return [PARTITION_PREFIX + key for key in sorted(keys.difference(non_empty_keys))]


def remove_orphan_files(
    table: DatedTable, remove_path: Callable[[str], None], min_age: timedelta = MIN_AGE
) -> DataFrame:
    """Remove and return the paths found by :func:`find_orphan_files`.

    The library only deletes files it created, so the caller supplies ``remove_path``, which must
    delete a file or a whole directory. Orphans hold no table rows, so cleanup is safe to interrupt.
    """
    orphans_df = find_orphan_files(table, min_age)
    for row in orphans_df.select("path").toLocalIterator():
        remove_path(files.join(table.path, row.path))
    return orphans_df
