"""Reports on tuning improvements and performance regressions, based on past run summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.paths import strip_trailing_slashes
from crawlprep.operators.ordered import with_recent_values

RECENT_RUNS = 5
MIN_RECENT_RUNS = 3
SLOW_FACTOR = 2


def improvement_pct(baseline_seconds: Column, tuned_seconds: Column) -> Column:
    """Return the percentage of baseline runtime saved by tuning, or null for a zero baseline."""
    return F.try_divide(baseline_seconds - tuned_seconds, baseline_seconds) * 100


def tuning_improvement(runs: DataFrame) -> DataFrame:
    """Compare the latest tuned run with the latest baseline for each input run in both modes."""
    run = F.struct(
        "timestamp_utc",
        "run_id",
        "runtime_seconds",
        "output_files_count",
        F.struct("output_rows", "invalid_rows").alias("counts"),
    )
    latest = runs.groupBy("input_path").agg(
        *[
            F.max(F.when(F.col("mode") == mode, run)).alias(mode)
            for mode in ("baseline", "tuned")
        ]
    )
    baseline = F.col("baseline")
    tuned = F.col("tuned")
    return latest.filter(baseline.isNotNull() & tuned.isNotNull()).select(
        "input_path",
        baseline.run_id.alias("baseline_run_id"),
        tuned.run_id.alias("tuned_run_id"),
        improvement_pct(baseline.runtime_seconds, tuned.runtime_seconds).alias(
            "improvement_pct"
        ),
        (baseline.output_files_count - tuned.output_files_count).alias("files_saved"),
        (baseline.counts == tuned.counts).alias("same_counts"),
    )


def run_regressions(runs: DataFrame) -> DataFrame:
    """Compare each run's seconds per million rows with the median of the previous five runs.

    Runs are compared within the same output directory and mode. Runs with no input rows are
    excluded because their cost is undefined.
    """
    costs = (
        runs.filter(F.col("input_rows") > 0)
        .select(
            strip_trailing_slashes("output_path").alias("output"),
            "mode",
            "timestamp_utc",
            "run_id",
            (F.col("runtime_seconds") * 1e6 / F.col("input_rows")).alias("cost"),
        )
        .distinct()
    )
    with_history = with_recent_values(
        costs,
        ["output", "mode"],
        ["timestamp_utc", "run_id"],
        "cost",
        RECENT_RUNS,
        "recent",
    )
    sorted_costs = F.sort_array("recent")
    count = F.size("recent")
    lower, upper = (
        F.get(sorted_costs, F.shiftright(count - offset, 1)) for offset in (1, 0)
    )
    median = F.when(count >= MIN_RECENT_RUNS, (lower + upper) / 2)
    is_slow = (F.col("cost") > SLOW_FACTOR * median).eqNullSafe(True)
    return with_history.select(
        "run_id", "cost", median.alias("usual_cost"), is_slow.alias("slow")
    )
