"""A keyed state table, stored LSM-style as a few runs that decrease in size from oldest to newest."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlprep.operators.joins import lookup_join
from crawlprep.schema import conform_to_schema, create_literal_df
from crawlprep.storage import files


@dataclass(frozen=True)
class _Version:
    """A version manifest. ``runs`` holds each run's ID and size in bytes, oldest first."""

    number: int = 0
    runs: Sequence[Sequence[int]] = ()
    load_id: str | None = None


class KeyedTable:
    """A merge-on-read state table made up of a base run followed by delta runs.

    ``merge`` reduces rows of ``schema`` to their current state and must be associative. Each
    upsert writes a new run. A run is compacted with the newer ones only once their combined size
    reaches its own, so each row is rewritten a logarithmic number of times. At most
    ``max_updates`` delta runs follow the base.

    If rows only merge when they share a value in one column, pass that column as ``key``. Rows
    in the oldest run with no newer update then avoid the shuffle during reads and compactions.

    Writes never modify a directory referenced by the last two versions, and a version is committed
    once its manifest is fully written. Older directories are reused, so no cleanup is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        max_updates: int = 15,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.max_updates = max_updates
        self.key = key

    def read(self) -> DataFrame:
        """Return the current state. The DataFrame stays readable during the next two upserts."""
        return self._merged(self._versions()[-1].runs)

    def read_unmerged(self) -> DataFrame:
        """Return all stored rows, including superseded ones. Merge a key's rows to get its state."""
        return self._rows(self._versions()[-1].runs)

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Merge ``df`` into the state, unless ``load_id`` matches the most recent upsert."""
        *_, current = versions = self._versions()
        if load_id is not None and load_id == current.load_id:
            return
        used_ids = {run_id for version in versions for run_id, _ in version.runs}
        free_ids = (run_id for run_id in count() if run_id not in used_ids)
        update_df = conform_to_schema(
            self.merge(conform_to_schema(df, self.schema)), self.schema
        )
        runs = [*current.runs, self._write(update_df, next(free_ids))]

        sizes = [size for _, size in runs]
        compaction_candidates = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        compact_from = min([*compaction_candidates, self.max_updates])
        if len(runs[compact_from:]) > 1:
            runs[compact_from:] = [
                self._write(self._merged(runs[compact_from:]), next(free_ids))
            ]
        next_version = _Version(current.number + 1, runs, load_id)
        files.write_record(
            self.spark, self._record(next_version.number), asdict(next_version)
        )

    def _merged(self, runs: Sequence[Sequence[int]]) -> DataFrame:
        if len(runs) < 2:
            return self._rows(runs)
        if self.key is None:
            return conform_to_schema(self.merge(self._rows(runs)), self.schema)
        updates_df = self._rows(runs[1:])
        updated_keys_df = updates_df.select(
            self.key, F.lit(True).alias("_touched")
        ).distinct()
        base_df = lookup_join(self._rows(runs[:1]), updated_keys_df, self.key)
        needs_merge = F.col("_touched").isNotNull() | F.col(self.key).isNull()
        merged_df = self.merge(
            conform_to_schema(base_df.filter(needs_merge), self.schema).union(
                updates_df
            )
        )
        return conform_to_schema(merged_df, self.schema).union(
            conform_to_schema(base_df.filter(~needs_merge), self.schema)
        )

    def _folder(self, run_id: int) -> str:
        return files.join(self.path, f"run-{run_id}")

    def _write(self, df: DataFrame, run_id: int) -> tuple[int, int]:
        df.write.mode("overwrite").parquet(self._folder(run_id))
        return run_id, files.get_disk_usage(self.spark, self._folder(run_id))[1]

    def _record(self, version_number: int) -> str:
        return files.join(self.path, f"_version-{version_number % 2}")

    def _versions(self) -> list[_Version]:
        manifests = (
            files.read_record(self.spark, self._record(slot)) for slot in (0, 1)
        )
        versions = [
            _Version(),
            *(_Version(**manifest) for manifest in manifests if manifest),
        ]
        return sorted(versions, key=lambda version: version.number)

    def _rows(self, runs: Sequence[Sequence[int]]) -> DataFrame:
        if not runs:
            return create_literal_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[self._folder(run_id) for run_id, _ in runs]
        )
