"""Sketch-based approximate aggregations for crawls where exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.times import week_start
from crawlprep.functions.urls import domain
from crawlprep.operators.enrich import get_valid_rows

# 2**15 registers: 16 kB per sketch and a standard error of 0.6%.
_LOG_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
# Tracking this many domains keeps the count error below 0.09% of all rows.
_TRACKED_DOMAINS = 3_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def daily_sketches(fetches: DataFrame) -> DataFrame:
    """Compute the document count and URL and text HyperLogLog sketches per non-null fetch date."""
    return (
        get_valid_rows(fetches)
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg(F.xxhash64("url"), _LOG_REGISTERS).alias("urls"),
            F.hll_sketch_agg(F.xxhash64("text"), _LOG_REGISTERS).alias("texts"),
        )
        .filter(F.col("fetch_date").isNotNull())
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs and texts per day, per week and overall from the daily sketches.

    A date may have several sketches, such as one per input batch.
    """
    period_starts = {
        "day": F.col("fetch_date"),
        "week": week_start("fetch_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        [
            F.struct(F.lit(g).alias("grain"), s.alias("period_start"))
            for g, s in period_starts.items()
        ]
    )
    return (
        sketches.select(F.inline(periods), "documents", "urls", "texts")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("documents").alias("documents"),
            F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("distinct_urls"),
            F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("distinct_texts"),
        )
    )


def length_quantiles(fetches: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of document length for each domain."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "content_length", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        get_valid_rows(fetches)
        .groupBy("domain")
        .agg(F.count("*").alias("documents"), estimates.alias("lengths"))
        .select(
            "domain",
            "documents",
            *[F.col("lengths")[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def estimate_frequent_domains(
    fetches: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the domains estimated to account for at least ``min_share`` of fetches with a URL.

    Each task keeps a frequent-items sketch, so the long tail of domains is never shuffled. The
    default threshold finds every domain with at least 1% of the rows and none with less than 0.5%.
    """
    max_tracked = F.lit(_TRACKED_DOMAINS)
    partial_sketches = (
        fetches.filter(F.col("url").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", domain(), max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Without a grouping key Spark would also combine the sketches of empty partitions, and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_domains = F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    estimates = merged.select(
        F.inline(top_domains).alias("domain", "estimated_rows"), "total_rows"
    )
    return estimates.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
