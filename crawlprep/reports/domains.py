"""Domain and site metrics: document yield, share of documents, outages and freshness."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions.times import SECONDS_PER_DAY, micros_between
from crawlprep.functions.urls import classify_url_defect, domain
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.operators.enrich import get_valid_rows, with_outcome
from crawlprep.operators.joins import lookup_join
from crawlprep.operators.ordered import running_min, scan_groups
from crawlprep.operators.validate import url_malformed

MIN_OUTAGE_FETCH_TIMES = 3


def domain_scorecard(fetches: DataFrame) -> DataFrame:
    """Return total, successful and valid fetch counts and document statistics per domain."""
    is_valid = F.col("is_valid")
    return (
        with_outcome(fetches)
        .groupBy("domain")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if("is_ok").alias("ok_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            (F.count_if(is_valid) / F.count("*")).alias("valid_share"),
            F.count_distinct(F.when(is_valid, F.col("url"))).alias("distinct_urls"),
            F.avg("content_length").alias("mean_length"),
            F.max(F.when(is_valid, F.col("fetch_date"))).alias("last_date"),
        )
    )


def url_defects(fetches: DataFrame) -> DataFrame:
    """Count fetches and published documents with malformed URLs, by defect type.

    The domain of a malformed URL is best-effort. ``junk_domains`` counts the documents whose
    domain is clearly not a hostname: it is empty or contains a scheme, a port or whitespace.
    """
    is_invalid_domain = F.col("domain").rlike(r"^$|[\s:@]")
    return (
        with_outcome(fetches.filter(url_malformed().broken_if))
        .groupBy(classify_url_defect().alias("defect"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if("is_valid").alias("documents"),
            F.count_if(F.col("is_valid") & is_invalid_domain).alias("junk_domains"),
            F.min("url").alias("example_url"),
        )
    )


def top_domains_per_day(fetches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top domains by document count, with their share of the daily total.

    The daily total is computed in the same aggregation and ranked ahead of the domains. Spark
    applies the rank limit within each partition, so no task processes all of a date's domains.
    """
    counts = (
        get_valid_rows(fetches)
        .groupingSets(
            [["fetch_date", "domain"], ["fetch_date"]], "fetch_date", "domain"
        )
        .agg(F.count("*").alias("documents"), F.grouping("domain").alias("is_total"))
    )
    date_window = Window.partitionBy("fetch_date")
    rank_window = date_window.orderBy(F.desc("is_total"), F.desc("documents"), "domain")
    ranked = counts.withColumn("rank", F.row_number().over(rank_window))
    top_rows = ranked.filter(F.col("rank") <= top_n + 1)
    return top_rows.select(
        "fetch_date",
        (F.col("rank") - 1).alias("place"),
        "domain",
        "documents",
        (F.col("documents") / F.max("documents").over(date_window)).alias("share"),
    ).filter(F.col("place") > 0)


def domain_outages(fetches: DataFrame) -> DataFrame:
    """Find periods of three or more consecutive fetch times with no response or a 5xx status.

    Failed fetch times are grouped into outages by the domain's next healthy fetch time.
    """
    status = status_code(fetches)
    # A filter on the grouping keys would be pushed below the aggregation and reparse each row.
    has_valid_keys = (F.col("domain") != "") & F.col("at").isNotNull()
    timeline = (
        fetches.withColumns({"domain": domain(), "at": fetch_time(fetches)})
        .groupBy("domain", "at")
        .agg(
            F.bool_and(status.isNull() | status.between(500, 599)).alias("down"),
            F.count_if(has_valid_keys).alias("rows"),
        )
        .filter(F.col("rows") > 0)
    )
    healthy_at = F.when(~F.col("down"), F.col("at"))
    return (
        scan_groups(
            timeline,
            ["domain"],
            ["at"],
            later={"recovered_at": running_min(healthy_at)},
        )
        .filter("down")
        .groupBy("domain", "recovered_at")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("last_failed_at"),
            F.sum("rows").alias("failed_rows"),
            F.count("*").alias("instants"),
        )
        .filter(F.col("instants") >= MIN_OUTAGE_FETCH_TIMES)
        .select("domain", "started_at", "last_failed_at", "failed_rows", "recovered_at")
    )


def site_freshness(fetches: DataFrame, sites: DataFrame, as_of: datetime) -> DataFrame:
    """Count each listed site's URLs with a valid fetch before ``as_of``, and how many are stale."""
    cutoff = F.lit(as_of)
    pages = (
        get_valid_rows(fetches)
        .filter(F.col("fetched_at") < cutoff)
        .groupBy("site_id", "url")
        .agg(F.max("fetched_at").alias("last_valid_at"))
    )
    max_age_micros = F.col("revisit_days").cast("decimal(10,0)") * (
        SECONDS_PER_DAY * 10**6
    )
    per_site = (
        lookup_join(pages, sites.select("site_id", "revisit_days"), "site_id", "inner")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("url_count"),
            F.count_if(micros_between("last_valid_at", cutoff) > max_age_micros).alias(
                "stale_urls"
            ),
            F.max("last_valid_at").alias("last_valid_at"),
        )
    )
    return sites.join(per_site, "site_id", "left").select(
        "site_id",
        "host",
        F.zeroifnull("url_count").alias("url_count"),
        F.when(F.col("revisit_days").isNotNull(), F.zeroifnull("stale_urls")).alias(
            "stale_urls"
        ),
        "last_valid_at",
    )
