"""A Parquet table partitioned by ``fetch_date``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crawlprep.schema import DOCUMENT_SCHEMA, conform_to_schema, create_literal_df
from crawlprep.storage import files
from crawlprep.storage.appends import append_once, build_tag_glob, create_tagged_writer
from crawlprep.storage.journal import APPENDS, LOADS, REWRITES, SPLITS, Journal
from crawlprep.storage.releases import Releases
from crawlprep.storage.workspace import Workspace

PARTITION_PREFIX = "fetch_date="
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_SLOT = "_file_slot"
_LEAVES = "_leaves"


def partition_key() -> Column:
    """Return ``fetch_date`` formatted as it appears in the partition directory name."""
    return F.coalesce(F.col("fetch_date").cast("string"), F.lit(NULL_DATE_PARTITION))


def collect_partition_keys(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct partition keys. There is one per date, so collecting is safe."""
    return sorted(row[0] for row in rows.select(partition_key()).distinct().collect())


def cluster_by_date(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cluster rows by date so that a write produces few files per partition.

    Hash partitioning on the date alone would send the largest date to a single task. A rebalance
    uses the same hash, then splits partitions above Spark's advisory size and coalesces small ones.
    """
    return rows.hint("rebalance", *([partitions] if partitions else []), "fetch_date")


def _parse_date_parts(date_str: str) -> tuple[int, ...]:
    """Parse (year, month, day). Faulty clocks can produce years outside Python's date range."""
    return tuple(int(part) for part in date_str.rsplit("-", 2))


class DatedTable:
    """Reads and writes the table at ``path``. Dates are identified by their partition keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = DOCUMENT_SCHEMA
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._rewrites = Journal(spark, path, REWRITES)
        self._splits = Journal(spark, path, SPLITS)

    def folder(self, key: str) -> str:
        return files.join(self.path, PARTITION_PREFIX + key)

    def exists(self) -> bool:
        """Whether the table was ever written. One that is being swapped must not pass for empty."""
        if files.exists(self.spark, self.path):
            return True
        if Releases(self.spark, self.path).is_swapping():
            raise RuntimeError(
                f"{self.path} is being swapped; if that was stopped, settle it"
            )
        return False

    def keys(self) -> list[str]:
        """Return all partition keys, using a single listing of the table's root directory."""
        names = files.list_child_names(self.spark, self.path) if self.exists() else []
        return [
            n.removeprefix(PARTITION_PREFIX)
            for n in names
            if n.startswith(PARTITION_PREFIX)
        ]

    def keys_between(self, first: date | None, last: date) -> list[str]:
        """Return the non-null partition keys from ``first`` (if given) to ``last``, inclusive."""
        low = _parse_date_parts(first.isoformat()) if first else ()
        high = _parse_date_parts(last.isoformat())
        return [
            key
            for key in self.keys()
            if key != NULL_DATE_PARTITION and low <= _parse_date_parts(key) <= high
        ]

    def read(
        self, keys: Iterable[str] | None = None, **metadata_columns: Column
    ) -> DataFrame:
        """Read the table, or only the given partitions, with the declared schema even if empty.

        Files in other partitions are not listed. ``metadata_columns`` are extra columns derived
        from Spark's ``_metadata``.
        """
        if keys is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [self.folder(key) for key in sorted(set(keys) & set(self.keys()))]
        options = {"basePath": self.path} if paths else {}
        stored_df = (
            self.spark.read.schema(self.schema).options(**options).parquet(*paths)
        )
        extra_columns = [
            column.alias(name) for name, column in metadata_columns.items()
        ]
        return stored_df.select(*self.schema.names, *extra_columns)

    def read_range(self, first: date, last: date) -> DataFrame:
        return self.read(self.keys_between(first, last))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the whole table, regardless of the session's partition overwrite mode."""
        writer = conform_to_schema(rows, self.schema).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("fetch_date").mode("overwrite").parquet(self.path)

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append rows exactly once; return False if this load already completed."""
        self.finish_stopped_changes()
        return append_once(
            conform_to_schema(rows, self.schema), self.path, load_id, ["fetch_date"]
        )

    def replace_dates(self, rows: DataFrame, keys: Iterable[str]) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``keys``.

        ``rows`` must not be derived from this table; use :meth:`rewrite_dates` in that case.
        """
        self.settle()
        self._overwrite_dates(rows, keys)

    def rewrite_dates(
        self, rows: DataFrame, keys: list[str], tasks: int | None = None
    ) -> None:
        """Like :meth:`replace_dates`, for rows derived from this table. Call :meth:`settle` first.

        A crash during the partition swap would lose these rows permanently, so they are first
        staged in the shared directory, from which the next write can complete the swap. If
        ``tasks`` is set, :data:`FILE_SLOT` assigns each row to a task, and thus an output file.

        Nothing is written if any file in these partitions has a column missing from the schema.
        """
        self._require_declared_columns(keys)
        workspace = Workspace(self.spark, "rewrite")
        entry = files.generate_unique_name("rewrite")
        details = {"copy": workspace.path("rows"), "keys": keys, "tasks": tasks}
        workspace.save(rows, "rows")
        self._rewrites.begin(entry, **details)
        self._finish_rewrite(entry, **details)
        workspace.remove(workspace.root)

    def split_dates(
        self,
        rows: DataFrame,
        keys: list[str],
        move_condition: Column,
        destination: str | None = None,
    ) -> None:
        """Like :meth:`rewrite_dates`, but move out the rows that match ``move_condition``.

        Matching rows are appended to ``destination`` with all their columns. Without a destination
        they are appended to this table and must belong to partitions outside ``keys``. Both writes
        share one journal entry, so a crash between them neither loses nor duplicates rows.
        """
        self._require_declared_columns(keys)
        workspace = Workspace(self.spark, "split")
        entry = files.generate_unique_name("split")
        flagged_df = rows.withColumn(_LEAVES, move_condition.eqNullSafe(True))
        flagged_df.write.partitionBy(_LEAVES).parquet(workspace.root)
        details = {
            "copy": workspace.root,
            "keys": keys,
            "schema": flagged_df.schema.jsonValue(),
            "destination": destination and files.qualify_path(self.spark, destination),
        }
        self._splits.begin(entry, **details)
        self._finish_split(entry, **details)
        workspace.remove(workspace.root)

    def finish_stopped_changes(self) -> None:
        """Complete interrupted operations that need no input data: swaps, rewrites and splits."""
        Releases(self.spark, self.path).settle()
        for entry, details in self._rewrites.unfinished().items():
            self._finish_rewrite(entry, **details)
        for entry, details in self._splits.unfinished().items():
            self._finish_split(entry, **details)

    def settle(self) -> None:
        """Prepare for a rewrite: recover interrupted operations and raise if a load is incomplete.

        A load identifies its rows by file name, and a rewrite would change those names.
        """
        self.finish_stopped_changes()
        for kind in (LOADS, APPENDS):
            Journal(self.spark, self.path, kind).require_finished()

    def _require_declared_columns(self, keys: list[str]) -> None:
        partition_paths = map(self.folder, keys)
        stored_columns = self.spark.read.parquet(
            *partition_paths, basePath=self.path, mergeSchema=True
        ).columns
        if undeclared := [
            name for name in stored_columns if name not in self.schema.names
        ]:
            raise ValueError(
                f"Rewriting {self.path} would drop its columns {undeclared}"
            )

    def _finish_split(
        self,
        entry: str,
        copy: str,
        keys: list[str],
        schema: dict,
        destination: str | None,
    ) -> None:
        staged_df = self.spark.read.schema(StructType.fromJson(schema)).parquet(copy)
        moved_df = staged_df.filter(_LEAVES).drop(_LEAVES)
        if destination:
            append_once(moved_df, destination, entry)
        else:
            append_once(
                conform_to_schema(moved_df, self.schema),
                self.path,
                entry,
                ["fetch_date"],
            )
        self._overwrite_dates(staged_df.filter(~F.col(_LEAVES)), keys)
        self._splits.finish(entry)

    def _finish_rewrite(
        self, entry: str, copy: str, keys: list[str], tasks: int | None
    ) -> None:
        schema = StructType([*self.schema, StructField(FILE_SLOT, LongType())])
        staged_df = self.spark.read.schema(schema).parquet(copy)
        if tasks:
            staged_df = staged_df.repartitionById(tasks, F.col(FILE_SLOT).cast("int"))
        self._overwrite_dates(staged_df, keys)
        self._rewrites.finish(entry)

    def _overwrite_dates(self, rows: DataFrame, keys: Iterable[str]) -> None:
        tag = files.generate_unique_name("rewrite")
        writer = create_tagged_writer(
            conform_to_schema(rows, self.schema), tag
        ).partitionBy("fetch_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        empty_df = create_literal_df(self.spark, self.schema).drop("fetch_date")
        for partition_path in map(self.folder, set(keys) & set(self.keys())):
            if not files.count_glob_matches(
                self.spark, files.join(partition_path, build_tag_glob(tag))
            ):
                empty_df.write.mode("overwrite").parquet(partition_path)
