"""Run both modes on one input to verify that tuning changes the file layout but not the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from crawlprep.functions.text import fingerprint
from crawlprep.jobs.curate import curate
from crawlprep.reports.runs import improvement_pct
from crawlprep.schema import create_literal_df, build_schema
from crawlprep.storage import files
from crawlprep.storage.dated import DatedTable

_METRICS_SCHEMA = build_schema(
    mode=StringType(),
    output_rows=LongType(),
    invalid_rows=LongType(),
    quarantine_columns=IntegerType(),
    unmatched_rows=LongType(),
    output_files=LongType(),
    runtime_seconds=DoubleType(),
)


def unmatched_rows(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """Count the rows on each side that are missing from the other, including duplicates.

    Only row hashes are shuffled.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            fingerprint(*left.columns).alias("row"), F.lit(sign).alias("sign")
        )

    hashes_df = hash_rows(left, 1).union(hash_rows(right, -1))
    net_counts_df = hashes_df.groupBy("row").agg(F.sum("sign").alias("n"))
    unmatched = [
        F.zeroifnull(F.sum(F.greatest(F.col("n") * sign, F.lit(0)))) for sign in (1, -1)
    ]
    return tuple(net_counts_df.agg(*unmatched).first())


def compare_modes(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    baseline_shuffle_partitions: int | None = 200,
    tuned_shuffle_partitions: int | None = 48,
    repartition: int | None = 48,
) -> DataFrame:
    """Run both modes, writing under ``output_dir``, and return one row of metrics per mode.

    The baseline runs first, so in a fresh session its runtime includes JVM warm-up.
    """
    mode_partitions = {
        "baseline": baseline_shuffle_partitions,
        "tuned": tuned_shuffle_partitions,
    }
    runs = [
        curate(
            spark,
            input_path,
            files.join(output_dir, mode, "documents"),
            files.join(output_dir, mode, "quarantine"),
            mode=mode,
            shuffle_partitions=num_partitions,
            repartition=repartition,
            summary_path=files.join(output_dir, "runs"),
        )
        for mode, num_partitions in mode_partitions.items()
    ]
    output_dfs = [DatedTable(spark, run.output_path).read() for run in runs]
    quarantine_dfs = [spark.read.parquet(run.invalid_output_path) for run in runs]
    records = [
        {
            "mode": run.mode,
            "output_rows": output_df.count(),
            "invalid_rows": quarantine_df.count(),
            "quarantine_columns": len(quarantine_df.columns),
            "unmatched_rows": unmatched_count,
            "output_files": run.output_files_count,
            "runtime_seconds": run.runtime_seconds,
        }
        for run, output_df, quarantine_df, unmatched_count in zip(
            runs, output_dfs, quarantine_dfs, unmatched_rows(*output_dfs)
        )
    ]
    improvement = improvement_pct(
        F.lit(runs[0].runtime_seconds), F.col("runtime_seconds")
    )
    return create_literal_df(spark, _METRICS_SCHEMA, records).withColumn(
        "improvement_pct", F.when(F.col("mode") == "tuned", improvement)
    )
