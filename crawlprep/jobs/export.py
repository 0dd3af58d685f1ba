"""Incremental JSON Lines export of the document table for consumers without Spark.

    <export>/date=2025-03-01/batch=<id>/part-*.json    one document per line
    <export>/_manifests/000007/part-*.json             one entry per date: row count and files

Exported files are immutable. A partition whose rows changed is written to a new batch directory,
and the highest-numbered manifest lists the active files. The manifest is committed by an atomic
rename after the data files are complete, so consumers that use it never see a partial export.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from crawlprep.functions.paths import parent
from crawlprep.functions.text import multiset_checksum
from crawlprep.schema import DOCUMENT_SCHEMA, create_local_df, build_schema
from crawlprep.sources.inference import NO_PARSER_LIMITS
from crawlprep.sources.listing import list_files
from crawlprep.storage import files
from crawlprep.storage.appends import create_tagged_writer
from crawlprep.storage.dated import PARTITION_PREFIX, DatedTable, partition_key
from crawlprep.storage.workspace import Workspace

# ``rows_checksum`` covers a partition's rows; ``source_checksum`` covers its source file metadata.
MANIFEST_SCHEMA = build_schema(
    date=StringType(),
    rows=LongType(),
    rows_checksum=StringType(),
    source_checksum=StringType(),
    folder=StringType(),
    files=ArrayType(StringType()),
)
_ENTRY_SCHEMA = MANIFEST_SCHEMA[:-1]
_MANIFESTS_DIR = "_manifests"


class Export:
    """A JSON Lines export at ``path``. Dates are identified by the table's partition keys.

    Only one record per date is collected to the driver, so driver memory use stays bounded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def manifest(self) -> DataFrame:
        """Return the current manifest, with relative paths; empty before the first export."""
        paths = [
            files.join(self.path, _MANIFESTS_DIR, name)
            for name in self._manifest_names()[-1:]
        ]
        return self.spark.read.schema(MANIFEST_SCHEMA).json(paths, mode="FAILFAST")

    def read(self, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
        """Read the exported documents referenced by the current manifest."""
        folders = [
            files.join(self.path, entry.folder) for entry in self._entries().values()
        ]
        reader = self.spark.read.schema(schema).options(**NO_PARSER_LIMITS)
        return reader.json(folders, mode="FAILFAST", recursiveFileLookup=True)

    def update(
        self, table: DatedTable, remove_folder: Callable[[str], None] | None = None
    ) -> dict[str, str]:
        """Export changed partitions and return each date's status: added, rewritten, kept or removed.

        Partitions whose source files are unchanged since the last export are not read. The rest
        are compared by row checksum, so compaction alone triggers no rewrite. Documents are never
        shuffled. An interrupted export is invisible to consumers and is safe to retry.

        The library only deletes files it created in the same run, so the caller supplies
        ``remove_folder``, which is called for each path in :meth:`outdated_folders`.
        """
        if files.is_within(self.spark, self.path, table.path):
            raise ValueError(f"An export cannot lie within its table: {self.path}")
        table.settle()
        old_entries = self._entries()
        source_checksums = _source_checksums(table)
        unchanged_keys = (
            key
            for key in old_entries
            if source_checksums.get(key) == old_entries[key].source_checksum
        )
        new_entries = {key: old_entries[key].asDict() for key in unchanged_keys}
        batch_id = files.generate_unique_name("export")
        keys_to_write = []
        for key, row_count, checksum in _row_checksums(
            table, source_checksums.keys() - new_entries.keys()
        ):
            if key in old_entries and old_entries[key].rows_checksum == checksum:
                folder = old_entries[key].folder
            else:
                folder = f"date={key}/batch={batch_id}"
                keys_to_write.append(key)
            new_entries[key] = dict(
                zip(
                    _ENTRY_SCHEMA.names,
                    (key, row_count, checksum, source_checksums[key], folder),
                )
            )

        if keys_to_write:
            self._write_dates(table.read(keys_to_write), batch_id)
        if new_entries != {key: entry.asDict() for key, entry in old_entries.items()}:
            self._write_manifest(list(new_entries.values()))
        for folder in self.outdated_folders() if remove_folder else ():
            remove_folder(folder)
        return (
            dict.fromkeys(old_entries, "removed")
            | dict.fromkeys(new_entries, "kept")
            | {
                key: "rewritten" if key in old_entries else "added"
                for key in keys_to_write
            }
        )

    def outdated_folders(self) -> list[str]:
        """List old manifests and the date and batch directories the current one does not reference."""
        active_folders = {entry.folder for entry in self._entries().values()}
        outdated = [f"{_MANIFESTS_DIR}/{name}" for name in self._manifest_names()[:-1]]
        for date_folder in self._children("", "date="):
            batches = self._children(date_folder + "/", "batch=")
            is_unreferenced = active_folders.isdisjoint(batches)
            outdated += (
                [date_folder]
                if is_unreferenced
                else [batch for batch in batches if batch not in active_folders]
            )
        return [files.join(self.path, folder) for folder in outdated]

    def _children(self, folder: str, prefix: str) -> list[str]:
        names = files.list_child_names(self.spark, files.join(self.path, folder))
        return [folder + name for name in names if name.startswith(prefix)]

    def _manifest_names(self) -> list[str]:
        names = files.list_child_names(
            self.spark, files.join(self.path, _MANIFESTS_DIR)
        )
        return sorted(filter(str.isdigit, names), key=int)

    def _entries(self) -> dict[str, Row]:
        return {entry.date: entry for entry in self.manifest().drop("files").collect()}

    def _write_dates(self, df: DataFrame, batch_id: str) -> None:
        output_df = df.select(
            "*", partition_key().alias("date"), F.lit(batch_id).alias("batch")
        )
        writer = create_tagged_writer(output_df, batch_id).partitionBy("date", "batch")
        writer.json(self.path, mode="append", ignoreNullFields=False)

    def _write_manifest(self, entries: list[dict]) -> None:
        entries_df = create_local_df(self.spark, _ENTRY_SCHEMA, entries)
        files_by_folder = list_files(self.spark, self.path).groupBy(
            parent("path").alias("folder")
        )
        file_lists_df = files_by_folder.agg(
            F.sort_array(F.collect_list("path")).alias("files")
        )
        manifest_df = entries_df.join(file_lists_df, "folder", "left").select(
            MANIFEST_SCHEMA.names
        )
        version = 1 + max(map(int, self._manifest_names()), default=0)
        manifests_dir = files.join(self.path, _MANIFESTS_DIR)
        with Workspace(self.spark, "draft", manifests_dir) as staging:
            manifest_df.repartition(1).sortWithinPartitions("date").write.json(
                staging.path("manifest")
            )
            files.move_to_new(
                self.spark, staging.path("manifest"), f"{manifests_dir}/{version:06d}"
            )


def _source_checksums(table: DatedTable) -> dict[str, str]:
    """Return a checksum of each partition's file paths, sizes and modification times."""
    key = F.regexp_extract("path", f"^{PARTITION_PREFIX}([^/]+)/", 1)
    file_metadata = F.concat_ws(":", "path", "size_bytes", F.unix_micros("modified_at"))
    files_df = list_files(table.spark, table.path).filter(key != "")
    return dict(files_df.groupBy(key).agg(multiset_checksum(file_metadata)).collect())


def _row_checksums(table: DatedTable, keys: set[str]) -> list[Row]:
    """Return the key, row count and row checksum of each non-empty partition in ``keys``."""
    if not keys:
        return []
    df = table.read(keys)
    checksum = multiset_checksum(F.to_json(F.struct("*")))
    return df.groupBy(partition_key()).agg(F.count("*"), checksum).collect()
