"""Reports on page changes over time and between crawls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import is_blank
from crawlprep.functions.times import seconds_between
from crawlprep.operators.columns import fetch_time, status_code
from crawlprep.operators.enrich import get_valid_rows, with_outcome
from crawlprep.operators.ordered import running_max, running_min, scan_groups, total
from crawlprep.storage.workspace import Workspace, leaves_only_its_result

TOO_MANY_REQUESTS = 429


def union_valid_rows(crawls: tuple[DataFrame, ...], *columns: str) -> DataFrame:
    """Union the given columns of the valid rows of several crawls, whose schemas may differ."""
    return reduce(
        DataFrame.union, (get_valid_rows(crawl).select(*columns) for crawl in crawls)
    )


@leaves_only_its_result
def version_history(*crawls: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each URL's content versions with their validity intervals (SCD Type 2).

    Reverting to earlier content counts as a new version. Observations with the same timestamp are
    ordered by content hash.
    """
    order_cols = ["fetched_at", "content_hash"]
    observations = (
        union_valid_rows(crawls, "url", *order_cols)
        .groupBy("url", *order_cols)
        .agg(F.count("fetched_at").alias("count"))
        .filter(F.col("count") > 0)
    )
    version_starts = (
        scan_groups(
            observations,
            ["url"],
            order_cols,
            earlier={"previous": running_max(F.struct(*order_cols))},
            later={"seen_after": total("count")},
            workspace=workspace,
        )
        .filter(~F.col("previous.content_hash").eqNullSafe(F.col("content_hash")))
        .select(
            "url",
            *order_cols,
            (F.col("count") + F.col("seen_after")).alias("seen_from_here")
        )
    )
    versions = scan_groups(
        version_starts,
        ["url"],
        order_cols,
        earlier={"older": total(F.lit(1))},
        later={"next": running_min(F.struct(*order_cols, "seen_from_here"))},
        workspace=workspace,
    )
    return versions.select(
        "url",
        (F.col("older") + 1).cast("int").alias("version"),
        "content_hash",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.col("seen_from_here") - F.zeroifnull("next.seen_from_here")).alias(
            "sightings"
        ),
    )


def crawl_diff(old_crawl: DataFrame, new_crawl: DataFrame) -> DataFrame:
    """Classify URLs valid in either crawl as added, changed, unchanged, failed or not revisited.

    Aggregating the union of both crawls avoids a join and shuffles URLs and hashes only once.
    """
    version = F.when(F.col("is_valid"), F.struct("fetched_at", "content_hash"))

    def select_versions(crawl: DataFrame, is_new: bool) -> DataFrame:
        return crawl.select(
            "url", version.alias("version"), F.lit(is_new).alias("is_new")
        )

    is_new = F.col("is_new")
    old_hash = F.col("old_hash")
    new_hash = F.col("new_hash")
    url_hashes = (
        select_versions(get_valid_rows(old_crawl), False)
        .union(select_versions(with_outcome(new_crawl), True))
        .groupBy("url")
        .agg(
            F.max(F.when(~is_new, F.col("version"))).content_hash.alias("old_hash"),
            F.max(F.when(is_new, F.col("version"))).content_hash.alias("new_hash"),
            F.bool_or(is_new).alias("revisited"),
        )
    )
    outcome = (
        F.when(old_hash.isNull(), "added")
        .when(old_hash == new_hash, "unchanged")
        .when(old_hash != new_hash, "changed")
        .when(F.col("revisited"), "failed")
        .otherwise("not_revisited")
    )
    return url_hashes.filter(old_hash.isNotNull() | new_hash.isNotNull()).select(
        "url", old_hash, new_hash, outcome.alias("outcome")
    )


def failure_recovery(fetches: DataFrame, *later_crawls: DataFrame) -> DataFrame:
    """Find the URL's next valid fetch after each timeout, 429 or 5xx response in ``fetches``.

    Failures and successes are unioned into one timeline per URL to avoid a pairwise join.
    """
    status = status_code(fetches)
    is_transient = (
        status.isNull() | (status == TOO_MANY_REQUESTS) | status.between(500, 599)
    )
    failures = fetches.filter(is_transient & ~is_blank("url")).select(
        "url", fetch_time(fetches).alias("fetched_at"), F.lit(True).alias("failed")
    )
    successes = union_valid_rows((fetches, *later_crawls), "url", "fetched_at")
    timeline = (
        failures.union(successes.withColumn("failed", F.lit(False)))
        .groupBy("url", "fetched_at")
        .agg(
            F.bool_or("failed").alias("failed"),
            F.bool_or(~F.col("failed")).alias("succeeded"),
        )
        .filter(F.col("fetched_at").isNotNull())
    )
    success_at = F.when(F.col("succeeded"), F.col("fetched_at"))
    return (
        scan_groups(
            timeline,
            ["url"],
            ["fetched_at"],
            later={"recovered_at": running_min(success_at)},
        )
        .filter("failed")
        .select(
            "url",
            F.col("fetched_at").alias("failed_at"),
            "recovered_at",
            seconds_between("fetched_at", "recovered_at").alias("wait_seconds"),
        )
    )
