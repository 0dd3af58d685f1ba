"""A file-based write-ahead log that tracks started and completed table operations."""

import re
from typing import Any

from pyspark.sql import SparkSession

from crawlprep.storage import files

# Types of multi-step operation.
APPENDS = "appends"
LOADS = "loads"
REPLAYS = "replays"
REWRITES = "rewrites"
SPLITS = "splits"

_OPEN = "open"
_ENTRY_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class Journal:
    """Journal entries for one ``kind`` of operation, stored in ``<table>/_<kind>``.

    Readers ignore directories that start with an underscore, and a full table overwrite clears the
    journals along with the data. A start record stays in the ``open`` subdirectory until its
    operation completes, so interrupted operations can be found without listing completed ones.
    """

    def __init__(self, spark: SparkSession, table_path: str, kind: str):
        self.spark = spark
        self.folder = files.join(table_path, f"_{kind}")

    def _path(self, entry: str, state: str, *subdirs: str) -> str:
        if not _ENTRY_NAME.fullmatch(entry):
            raise ValueError(
                f"An id may hold only letters, digits, '-' and '_': {entry!r}"
            )
        return files.join(self.folder, *subdirs, f"{entry}.{state}")

    def begin(self, entry: str, **details: Any) -> None:
        """Record the details needed to recover the operation. Call before modifying the table."""
        files.write_record(self.spark, self._path(entry, "begun", _OPEN), details)

    def finish(self, entry: str, **results: Any) -> None:
        files.write_record(self.spark, self._path(entry, "done"), results)
        open_path = self._path(entry, "begun", _OPEN)
        archive_path = self._path(entry, "begun")
        if files.exists(self.spark, open_path) and not files.exists(
            self.spark, archive_path
        ):
            files.move(self.spark, open_path, archive_path)

    def details(self, entry: str) -> dict[str, Any] | None:
        """Return the details recorded by :meth:`begin`, or None if the operation never started."""
        open_record = files.read_record(self.spark, self._path(entry, "begun", _OPEN))
        if open_record is not None:
            return open_record
        return files.read_record(self.spark, self._path(entry, "begun"))

    def results(self, entry: str) -> dict[str, Any] | None:
        """Return the results recorded by :meth:`finish`, or None if the operation is incomplete."""
        return files.read_record(self.spark, self._path(entry, "done"))

    def is_finished(self, entry: str) -> bool:
        return files.exists(self.spark, self._path(entry, "done"))

    def finished(self) -> list[str]:
        """Return the sorted IDs of all completed operations."""
        names = files.list_child_names(self.spark, self.folder)
        return [name.removesuffix(".done") for name in names if name.endswith(".done")]

    def unfinished(self) -> dict[str, dict[str, Any]]:
        """Return the details of each started but incomplete operation, keyed by ID."""
        names = files.list_child_names(self.spark, files.join(self.folder, _OPEN))
        started = (
            name.removesuffix(".begun") for name in names if name.endswith(".begun")
        )
        pending = {
            entry: self.details(entry)
            for entry in started
            if not self.is_finished(entry)
        }
        return {
            entry: details for entry, details in pending.items() if details is not None
        }

    def require_finished(self) -> None:
        """Raise if an interrupted operation of this kind still needs to be resumed."""
        if pending := sorted(self.unfinished()):
            raise RuntimeError(
                f"First resume what was stopped in {self.folder}: {pending}"
            )
