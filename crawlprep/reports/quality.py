"""Data quality reports: row counts by outcome, rejection reasons and document statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions.text import content_source
from crawlprep.operators.columns import status_code
from crawlprep.operators.enrich import (
    enrich_and_validate,
    invalid_rows,
    filter_successful,
    get_valid_rows,
    with_outcome,
)
from crawlprep.operators.joins import lookup_join
from crawlprep.operators.sampling import sample_per_group
from crawlprep.schema import create_literal_df

PRIOR_DAYS = 7
MIN_ROWS_FOR_ALERT = 5
# An alert requires the invalid rate to rise by more than 1 / ALERT_RISE_DIVISOR (absolute).
ALERT_RISE_DIVISOR = 4


def daily_funnel(fetches: DataFrame) -> DataFrame:
    """Count dropped, invalid and valid rows per fetch date, with its share of all valid rows."""
    daily_counts = (
        with_outcome(fetches)
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(~F.col("is_ok")).alias("dropped_rows"),
            F.count_if(F.col("is_ok") & ~F.col("is_valid")).alias("invalid_rows"),
            F.count_if("is_valid").alias("valid_rows"),
            F.zeroifnull(F.sum("content_length")).alias("total_length"),
        )
    )
    # An unpartitioned window is safe here because the aggregation leaves one row per date.
    total_valid_rows = F.sum("valid_rows").over(Window.partitionBy())
    return daily_counts.withColumn(
        "table_share", F.try_divide("valid_rows", total_valid_rows)
    )


def error_code_breakdown(fetches: DataFrame) -> DataFrame:
    """Count failures per date and error code, with their share of the date's successful fetches."""
    error_counts = (
        enrich_and_validate(fetches).groupBy("fetch_date", "validation_errors").count()
    )
    ok_rows = F.sum("count").over(Window.partitionBy("fetch_date"))
    return (
        error_counts.withColumn("ok_rows", ok_rows)
        .withColumn("error_code", F.explode("validation_errors"))
        .groupBy("fetch_date", "error_code")
        .agg(
            F.sum("count").alias("failed_rows"),
            (F.sum("count") / F.max("ok_rows")).alias("failed_share"),
        )
    )


def status_class(status: Column) -> Column:
    return (
        F.when(status.isNull(), "no_answer")
        .when(status == 200, "ok")
        .when(status.between(300, 399), "redirect")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .otherwise("other")
    )


def status_rollup(fetches: DataFrame, sites: DataFrame) -> DataFrame:
    """Count all fetches by site category and status class; a null in either marks a subtotal."""
    status_class_col = status_class(status_code(fetches)).alias("status_class")
    classified = fetches.select("site_id", "url", status_class_col)
    url_counts = (
        lookup_join(classified, sites.select("site_id", "category"), "site_id")
        .fillna("unknown", ["category"])
        .groupBy("category", "status_class", "url")
        .count()
    )
    # A zero-count placeholder row ensures that empty input still produces a grand total.
    placeholder = create_literal_df(
        fetches.sparkSession,
        url_counts.schema,
        [{"category": "", "status_class": "", "count": 0}],
    )
    cube_df = (
        url_counts.union(placeholder)
        .cube("category", "status_class")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("url").alias("distinct_urls"),
        )
        .filter(
            (F.col("row_count") > 0) | F.coalesce("category", "status_class").isNull()
        )
    )
    total_rows = fetches.agg(F.count("*")).scalar()
    return cube_df.withColumn("share", F.try_divide("row_count", total_rows))


def invalid_rate_alerts(fetches: DataFrame) -> DataFrame:
    """Flag, per site and day, a spike in the invalid document rate relative to the prior week."""
    daily_counts = (
        with_outcome(filter_successful(fetches))
        .groupBy("site_id", "fetch_date")
        .agg(
            F.count("*").alias("ok_rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        )
        .dropna(subset=["site_id", "fetch_date"])
    )
    prior_week = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("fetch_date"))
        .rangeBetween(-PRIOR_DAYS, -1)
    )
    count_cols = ("ok_rows", "invalid_rows")
    with_prior = daily_counts.withColumns(
        {
            f"prior_{name}": F.zeroifnull(F.sum(name).over(prior_week))
            for name in count_cols
        }
    )
    # Compare the rates by cross-multiplying decimals, which is exact and cannot overflow.
    ok, invalid, prior_ok, prior_invalid = (
        F.col(prefix + name).cast("decimal(16,0)")
        for prefix in ("", "prior_")
        for name in count_cols
    )
    is_spike = (
        invalid * prior_ok - prior_invalid * ok
    ) * ALERT_RISE_DIVISOR > ok * prior_ok
    return with_prior.withColumn(
        "alert", (F.least(ok, prior_ok) >= MIN_ROWS_FOR_ALERT) & is_spike
    )


def doc_id_conflicts(fetches: DataFrame) -> DataFrame:
    """Find duplicate document IDs and classify them by whether the URL or only the text differs."""
    conflict_type = (
        F.when(F.col("url_count") > 1, "url_conflict")
        .when(F.col("text_count") > 1, "content_changed")
        .otherwise("repeat")
    )
    return (
        get_valid_rows(fetches)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("url").alias("url_count"),
            F.count_distinct("content_hash").alias("text_count"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("kind", conflict_type)
    )


def length_distribution(fetches: DataFrame) -> DataFrame:
    """Count documents per content source and power-of-two length bucket, with cumulative shares."""
    bucket_start = F.pow(2, F.length(F.bin("content_length")) - 1).cast("bigint")
    buckets = (
        get_valid_rows(fetches)
        .groupBy(
            content_source().alias("content_source"), bucket_start.alias("bucket_start")
        )
        .agg(
            F.count("*").alias("documents"),
            F.sum("content_length").alias("total_length"),
        )
    )
    window = Window.partitionBy("content_source")
    running_total = F.sum("documents").over(window.orderBy("bucket_start"))
    return buckets.withColumn(
        "cumulative_share", running_total / F.sum("documents").over(window)
    )


def review_sample(fetches: DataFrame, size: int = 20, seed: int = 13) -> DataFrame:
    """Return a reproducible random sample of rejected rows for each combination of error codes."""
    display_cols = ("doc_id", "url", "fetch_timestamp")
    rejected = invalid_rows(fetches).select(
        F.array_join("validation_errors", ",").alias("error_codes"), *display_cols
    )
    sample = sample_per_group(rejected, "error_codes", size, seed)
    return sample.select("error_codes", "sample_no", "group_rows", *display_cols)
