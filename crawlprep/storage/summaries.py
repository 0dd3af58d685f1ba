"""Summaries of completed runs, stored as one JSON file per run."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlprep.schema import RUN_SUMMARY_SCHEMA, create_literal_df
from crawlprep.storage import files


@dataclass(frozen=True)
class RunSummary:
    """Input and output metrics for a run. Settings that were unset or had no effect are None."""

    mode: str
    spark_version: str
    input_path: str
    output_path: str
    invalid_output_path: str | None
    input_rows: int
    output_rows: int
    invalid_rows: int
    runtime_seconds: float
    shuffle_partitions: int | None
    repartition: int | None
    output_files_count: int
    output_size_bytes: int
    timestamp_utc: str


def default_summary_path(output_path: str) -> str:
    """Return a sibling path of the table, since every run replaces the table directory."""
    return output_path.rstrip("/") + "_runs"


def write_summary(spark: SparkSession, summary_dir: str, summary: RunSummary) -> None:
    name = files.generate_unique_name(f"run_{summary.mode}_{summary.timestamp_utc}")
    files.write_record(spark, files.join(summary_dir, f"{name}.json"), asdict(summary))


def read_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Read all run summaries, skipping truncated ones because those runs did not complete."""
    if not files.exists(spark, summary_dir):
        return create_literal_df(spark, RUN_SUMMARY_SCHEMA)
    return (
        spark.read.schema(RUN_SUMMARY_SCHEMA)
        .json(summary_dir)
        .filter("timestamp_utc IS NOT NULL")
    )
