"""Readers for raw crawl data and for the tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crawlprep.operators.validate import FieldPath
from crawlprep.sources.jsonl import read_jsonl_fetches
from crawlprep.sources.parquet import read_with_merged_schema
from crawlprep.storage import files

FORMATS = ("parquet", "jsonl")


def detect_format(path: str) -> str:
    """Return ``parquet`` if the path ends in ``.parquet`` (case-insensitive), else ``jsonl``."""
    return "parquet" if path.rstrip("/").lower().endswith(".parquet") else "jsonl"


def read_fetches(
    spark: SparkSession,
    path: str,
    input_format: str | None = None,
    extra_fields: str | None = None,
    *,
    infer: bool = True,
    expected: Iterable[FieldPath] = (),
) -> DataFrame:
    """Read fetches from a file or directory, detecting the format from the path by default.

    Schemas are merged across all files for Parquet and across all lines for JSON Lines. The
    remaining arguments apply only to JSON Lines; see
    :func:`~crawlprep.sources.jsonl.read_jsonl_fetches`.
    """
    input_format = input_format or detect_format(path)
    if input_format not in FORMATS:
        raise ValueError(
            f"Unknown input format {input_format!r}; choose from {FORMATS}"
        )
    if input_format == "parquet":
        return read_with_merged_schema(spark, path)
    return read_jsonl_fetches(spark, path, extra_fields, infer=infer, expected=expected)


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
