"""Estimate how often each site's pages change and compare that with its revisit interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.times import SECONDS_PER_DAY, micros_between
from crawlprep.operators.enrich import get_valid_rows
from crawlprep.operators.ordered import running_max, scan_groups
from crawlprep.storage.workspace import Workspace, leaves_only_its_result

MIN_REVISITS = 10
# Longer intervals between fetches are still included, but may be caused by an incorrect clock.
SUSPECT_GAP_DAYS = 365

_BANDS_PER_DOUBLING = 8
_BISECTION_ITERATIONS = 60


def revisits(fetches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per valid refetch of a page, with elapsed ``days`` and a ``changed`` flag."""
    snapshots = (
        get_valid_rows(fetches)
        .groupBy("site_id", "url", "fetched_at")
        .agg(F.max("content_hash").alias("content_hash"))
        .dropna(subset=["site_id", "fetched_at"])
    )
    previous = {"previous": running_max(F.struct("fetched_at", "content_hash"))}
    days = micros_between("previous.fetched_at", "fetched_at") / (
        SECONDS_PER_DAY * 10**6
    )
    changed = F.col("content_hash") != F.col("previous.content_hash")
    page_keys = ["site_id", "url"]
    return (
        scan_groups(
            snapshots, page_keys, ["fetched_at"], earlier=previous, workspace=workspace
        )
        .select("site_id", days.alias("days"), changed.alias("changed"))
        .filter(F.col("days").isNotNull())
    )


def _estimate_change_period(
    buckets: Column, changes: Column, unchanged_days: Column, total_days: Column
) -> Column:
    """Solve ``sum(days / expm1(days / period)) = unchanged_days`` for ``period`` by bisection.

    The sum runs over the intervals with a change. Each term lies between ``period - days / 2``
    and ``period``, which brackets the solution.
    """

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = F.sqrt(bounds[0] * bounds[1])

        def add_term(acc: Column, bucket: Column) -> Column:
            return acc + bucket["days"] / F.expm1(
                bucket["days"] / bucket["gaps"] / midpoint
            )

        is_too_high = F.aggregate(buckets, F.lit(0.0), add_term) > unchanged_days
        return F.when(is_too_high, F.array(bounds[0], midpoint)).otherwise(
            F.array(midpoint, bounds[1])
        )

    initial_bounds = F.array(
        unchanged_days / changes, (unchanged_days + total_days / 2) / changes
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_ITERATIONS), initial_bounds, bisect_step
    )[0]


@leaves_only_its_result
def revisit_advice(
    fetches: DataFrame, sites: DataFrame, *, workspace: Workspace
) -> DataFrame:
    """Estimate the days between changes for each of ``sites`` and recommend a schedule adjustment.

    A revisit shows only whether a page changed, not how many times, so changes per elapsed day
    would underestimate the rate of frequently updated sites. This instead computes the maximum
    likelihood estimate for a Poisson process, as in Cho and Garcia-Molina, "Estimating Frequency
    of Change" (2003). All revisits are used; intervals of similar length are bucketed. The advice
    is ``keep`` if the revisit interval is within a factor of two of the estimated period.

    If no revisit detected a change, ``change_days`` is the total observed time, ``bound`` is
    ``at least`` and the advice is never ``sooner``. If every revisit did, ``bound`` is ``at most``
    and the advice is never ``later``.
    """
    bucket = F.floor(F.log2("days") * _BANDS_PER_DOUBLING)
    bucket_stats = (
        revisits(fetches, workspace)
        .groupBy("site_id", "changed", bucket)
        .agg(
            F.count("*").alias("gaps"),
            F.sum("days").alias("days"),
            F.count_if(F.col("days") > SUSPECT_GAP_DAYS).alias("suspect"),
        )
    )
    changed = F.col("changed")
    site_stats = bucket_stats.groupBy("site_id").agg(
        F.sum("gaps").alias("revisits"),
        F.sum(F.when(changed, F.col("gaps")).otherwise(0)).alias("changes"),
        F.sum("suspect").alias("suspect_gaps"),
        F.sum("days").alias("watched"),
        F.sum(F.when(~changed, F.col("days"))).alias("quiet"),
        F.collect_list(F.when(changed, F.struct("gaps", "days"))).alias("bands"),
    )
    revisit_count = F.col("revisits")
    change_count = F.col("changes")
    total_days = F.col("watched")
    # With no unchanged interval the estimate would be zero, so assume half an average interval.
    unchanged_days = F.coalesce("quiet", total_days / revisit_count / 2)
    period = F.when(change_count == 0, total_days).otherwise(
        _estimate_change_period(
            F.col("bands"), change_count, unchanged_days, total_days
        )
    )
    bound = F.when(change_count == 0, "at least").when(
        change_count == revisit_count, "at most"
    )
    estimates = site_stats.withColumns(
        {
            "change_days": F.when(revisit_count >= MIN_REVISITS, period),
            "bound": F.when(revisit_count >= MIN_REVISITS, bound),
        }
    )
    ratio = F.col("revisit_days") / F.col("change_days")
    advice = (
        F.when((ratio > 2) & (change_count > 0), "sooner")
        .when((ratio < 0.5) & (change_count < revisit_count), "later")
        .when(ratio.isNotNull(), "keep")
    )
    count_cols = ["revisits", "changes", "suspect_gaps"]
    return (
        sites.join(estimates, "site_id", "left")
        .fillna(0, count_cols)
        .select("site_id", "host", "revisit_days", *count_cols, "change_days", "bound")
        .withColumn("advice", advice)
    )
