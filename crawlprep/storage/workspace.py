"""Folders for intermediate tables, on storage that outlives any executor."""

import tempfile
from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from crawlprep.settings import eager_shuffle_cleanup
from crawlprep.storage import files


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Stands in for the shared folder in a local session, and is removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="crawlprep-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_process_temp_dir().name}"


class Workspace:
    """A new folder below the shared folder or ``parent``, owned by the run that made this object.

    Used as a context manager it is removed at the end. Otherwise it stays, since results that
    are read lazily still point into it.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self.spark = spark
        self.name = files.generate_unique_name(label)
        self.root = files.join(
            parent or files.join(shared_folder(spark), "crawlprep"), self.name
        )
        self._saved: dict[DataFrame, str] = {}

    def path(self, *names: str) -> str:
        return files.join(self.root, *names)

    def save(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Write a frame and read it back, which cuts its lineage and frees its shuffle files."""
        path = self.path(name or files.generate_unique_name("step"))
        with eager_shuffle_cleanup(self.spark):
            rows.write.parquet(path)
        stored = self.spark.read.schema(rows.schema).parquet(path)
        self._saved[stored] = path
        return stored

    def discard(self, stored: DataFrame) -> None:
        """Delete a table that :meth:`save` returned and that nothing will read again."""
        self.remove(self._saved.pop(stored))

    def make_folder(self, path: str) -> None:
        system, location = self._own(path)
        system.mkdirs(location)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within the workspace."""
        for path in (source, target):
            self._own(path)
        files.move(self.spark, source, target)

    def remove(self, path: str) -> None:
        """Delete a file or folder of this workspace. Any other path is refused."""
        system, location = self._own(path)
        system.delete(location, True)

    def _own(self, path: str):
        if not files.is_within(self.spark, path, self.root):
            raise PermissionError(f"{path} was not made by this run")
        return files.resolve_path(self.spark, path)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.remove(self.root)


def leaves_only_its_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give a function of frames a ``workspace``, which is removed once its result is stored."""

    @wraps(steps)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with Workspace(rows.sparkSession, "steps") as workspace:
            result = steps(rows, *args, workspace=workspace, **kwargs)
            return Workspace(rows.sparkSession, steps.__name__).save(result)

    return run
