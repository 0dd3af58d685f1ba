"""Streaming file sources for incoming crawl data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from crawlprep.schema import FETCH_SCHEMA


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files over a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_fetches(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = FETCH_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files that arrive anywhere under ``input_dir``.

    Extend the schema for jobs that read extra crawler columns, ``delivered_at`` or ``site_id``.
    """
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` rows from text files that arrive under ``input_dir``.

    If a source file arrives as a directory of part files, pass a ``file_name`` expression that
    derives its name from ``_metadata``.
    """
    file_name = F.col("_metadata.file_name") if file_name is None else file_name
    lines = _create_stream_reader(spark, files_per_batch).text(input_dir)
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))
