"""Safely replace a table and its quarantine using write-audit-publish, with rollback support.

A run stages its output next to each published directory, in ``<folder>_versions/<run>/new``. Once
everything is written and validated, two renames move the published directory to ``<run>/old`` and
the staged one into its place. A rollback reverses the renames. The published paths remain plain
Parquet directories.

A journal entry is written before the renames, and the directory state shows which renames are
still pending, so the next writer can complete an interrupted swap.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from crawlprep.storage import files
from crawlprep.storage.journal import Journal
from crawlprep.storage.workspace import Workspace


def versions_path(path: str) -> str:
    """Return the versions directory, a sibling of ``path`` so renames stay on one file system."""
    return path.rstrip("/") + "_versions"


class _Swap(NamedTuple):
    """A published ``path``, the run's staging ``folder``, and whether it replaces existing data."""

    path: str
    folder: str
    replaces: bool

    @property
    def new(self) -> str:
        return files.join(self.folder, "new")

    @property
    def old(self) -> str:
        return files.join(self.folder, "old")


class Releases:
    """Manages the runs published at ``table_path`` and the versions they replaced."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark, self.table_path = spark, table_path
        self._folder = self._versions_of(table_path)
        self._published = Journal(spark, self._folder, "published")
        self._undone = Journal(spark, self._folder, "undone")

    def runs(self) -> list[str]:
        """Return the IDs of runs not rolled back, oldest first. The last is currently published."""
        return sorted(set(self._published.finished()) - set(self._undone.finished()))

    @contextmanager
    def staged(self, companion_paths: Sequence[str] = ()) -> Iterator[dict[str, str]]:
        """Yield a mapping from the table path and each companion path to a new staging directory.

        All paths are published together when the block exits. If it raises, the staging
        directories are removed and nothing else changes.
        """
        self.settle()
        run_number = f"{len(self._published.finished()) + 1:06d}"
        workspaces = {self.table_path: Workspace(self.spark, run_number, self._folder)}
        run_id = workspaces[self.table_path].name
        for path in companion_paths:
            workspaces[path] = Workspace(self.spark, run_id, self._versions_of(path))
        try:
            yield {
                path: workspace.path("new") for path, workspace in workspaces.items()
            }
        except Exception:
            for workspace in workspaces.values():
                workspace.remove(workspace.root)
            raise
        swaps = [
            _Swap(
                files.qualify_path(self.spark, path),
                workspace.root,
                files.exists(self.spark, path),
            )
            for path, workspace in workspaces.items()
        ]
        self._published.begin(run_id, swaps=swaps)
        self._swap_in(run_id)

    def roll_back(self, run_id: str) -> bool:
        """Restore the directories that a run replaced; return False if already rolled back.

        Only the currently published run can be rolled back, so revert one run at a time. Data
        loaded since it was published is unpublished with it and kept in the run's directory.
        """
        self.settle()
        if self._undone.is_finished(run_id):
            return False
        if self.runs()[-1:] != [run_id]:
            raise ValueError(f"{run_id} is not the published run of {self.table_path}")
        for swap in self._swaps(run_id):
            if swap.replaces and not files.exists(self.spark, swap.old):
                raise FileNotFoundError(
                    f"The version that {run_id} replaced is gone: {swap.old}"
                )
        self._undone.begin(run_id)
        self._swap_back(run_id)
        return True

    def is_swapping(self) -> bool:
        """Return whether a publish or rollback has started its renames but not completed them."""
        return bool(self._published.unfinished() or self._undone.unfinished())

    def settle(self) -> None:
        """Complete any publish or rollback that was interrupted between renames."""
        for run_id in self._published.unfinished():
            self._swap_in(run_id)
        for run_id in self._undone.unfinished():
            self._swap_back(run_id)

    def retired_folders(self, keep: int = 1) -> list[str]:
        """Return the directories that can be deleted while still allowing ``keep`` rollbacks.

        These hold older versions, rolled-back runs and orphaned output from killed runs. Do not
        call this while a run is writing.
        """
        self.settle()
        retained_runs = self.runs()[::-1][:keep]
        root = self._folder
        published_runs = self._published.finished()
        runs_on_disk = [
            name
            for name in files.list_child_names(self.spark, root)
            if name[:6].isdigit()
        ]
        expired_runs = tuple({*published_runs, *runs_on_disk}.difference(retained_runs))
        version_dirs = {root} | {
            versions_path(s.path) for run in published_runs for s in self._swaps(run)
        }
        return sorted(
            files.join(version_dir, name)
            for version_dir in version_dirs
            for name in files.list_child_names(self.spark, version_dir)
            if name.startswith(expired_runs)
        )

    def _versions_of(self, path: str) -> str:
        return versions_path(files.qualify_path(self.spark, path))

    def _swaps(self, run_id: str) -> list[_Swap]:
        return [_Swap(*swap) for swap in self._published.details(run_id)["swaps"]]

    def _swap_in(self, run_id: str) -> None:
        for swap in self._swaps(run_id):
            if files.exists(self.spark, swap.new):
                self._move(swap.path, swap.old)
                self._move(swap.new, swap.path)
            self.spark.catalog.refreshByPath(swap.path)
        self._published.finish(run_id)

    def _swap_back(self, run_id: str) -> None:
        for swap in self._swaps(run_id):
            if files.exists(self.spark, swap.old) or not swap.replaces:
                self._move(swap.path, swap.new)
                self._move(swap.old, swap.path)
            self.spark.catalog.refreshByPath(swap.path)
        self._undone.finish(run_id)

    def _move(self, source: str, target: str) -> None:
        if files.exists(self.spark, source):
            files.move_to_new(self.spark, source, target)
