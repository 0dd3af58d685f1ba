"""Exact-size random samples per group that do not depend on how the rows are partitioned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions import named

_MANTISSA = 2**52


def sample_per_group(df: DataFrame, group_by: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement.

    Adds a 1-based ``sample_no`` and the group's row count, ``group_rows``. Each row gets an
    exponentially distributed arrival time derived from a hash of the seed and its values, and
    the earliest arrivals form the sample. Exact duplicates are collapsed into a count, and their
    arrival times are generated as order statistics: each gap is an exponential draw divided by
    the number of copies remaining, so at most ``size`` times are needed per distinct row.
    """
    columns = [named(name) for name in df.columns]
    counts_df = df.groupBy(columns).agg(F.count("*").alias("_copies"))

    # Spark's hash skips nulls, so add null flags to distinguish ("a", null) from (null, "a").
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *[column.isNull() for column in columns]
    )

    def next_arrival_time(elapsed: Column, copy_index: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64(row_hash, copy_index), F.lit(_MANTISSA)) + 0.5
        ) / _MANTISSA
        return elapsed - F.log(uniform) / (F.col("_copies") - copy_index)

    copy_indices = F.explode(
        F.sequence(F.lit(0), F.least(F.col("_copies"), F.lit(size)) - 1)
    )
    arrivals_df = counts_df.withColumn("_copy", copy_indices).withColumn(
        "_arrival",
        F.aggregate(F.sequence(F.lit(0), "_copy"), F.lit(0.0), next_arrival_time),
    )
    # Spark applies the row_number limit within each partition before the shuffle.
    window = Window.partitionBy(group_by).orderBy("_arrival", *columns)
    sampled_df = arrivals_df.withColumn(
        "sample_no", F.row_number().over(window)
    ).filter(F.col("sample_no") <= size)
    group_sizes_df = counts_df.groupBy(F.col(group_by).alias("_group")).agg(
        F.sum("_copies").alias("group_rows")
    )
    return sampled_df.join(
        group_sizes_df, F.col(group_by).eqNullSafe(F.col("_group"))
    ).select(*columns, "sample_no", "group_rows")
