"""Column expressions for slash-separated storage paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlprep.functions import ColumnOrName


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string without a slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def self_and_ancestors(folder: ColumnOrName) -> Column:
    """Return the folder and its ancestors: ``/a/b`` gives ``''``, ``/a`` and ``/a/b``."""
    segments = F.split(folder, "/")
    depths = F.sequence(F.lit(1), F.size(segments))
    return F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "/")
    )


def strip_trailing_slashes(path: ColumnOrName) -> Column:
    """Normalize a folder path by removing trailing slashes."""
    return F.rtrim(path, F.lit("/"))


def is_data_file(path: ColumnOrName) -> Column:
    """Check whether a path is a data file, as opposed to a marker or checksum file."""
    return base_name(path).startswith("part-")
