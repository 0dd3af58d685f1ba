"""Forecast job runtime from run summaries and recommend the settings that minimize it."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions.paths import parent, strip_trailing_slashes
from crawlprep.jobs.curate import MODES
from crawlprep.operators.joins import lookup_join
from crawlprep.reports.runs import RECENT_RUNS, improvement_pct
from crawlprep.storage.workspace import Workspace

SETTINGS = ("mode", "shuffle_partitions", "repartition")

_SPARK_DEFAULT_PARTITIONS = 200
_SECONDS_RANGE = (0.01, 1e9)
# Job startup overhead as an equivalent row count, which flattens the curve for small inputs.
_START_UP_ROWS = 100_000
# Runs with a larger residual (in log-seconds) are outliers, and their influence is capped.
_TYPICAL_ERROR = 0.25
# A dataset's offset is the mean of its residuals, each clipped to _LARGEST_ERROR, shrunk toward
# zero by a prior of _PRIOR_RUNS runs with no error.
_LARGEST_ERROR, _PRIOR_RUNS = 1.0, 5
_RIDGE_PENALTY = 1e-3
# Minimum fraction of the runtime that a setting change must save to be recommended.
_MIN_SAVING = 0.03


def data_set() -> Column:
    """Return the parent directory of a run's output, shared by both modes of a dataset."""
    return parent(strip_trailing_slashes("output_path"))


def _feature_columns() -> list[Column]:
    """Return the features known at run start, transformed so log runtime is roughly linear."""
    effective_rows = (
        F.greatest(F.col("input_rows"), F.lit(0)).cast("double") + _START_UP_ROWS
    )
    log_size = F.log(effective_rows / 1e6)
    size_hinge = F.greatest(log_size, F.lit(0.0))
    is_json = ~F.lower(strip_trailing_slashes("input_path")).endswith(".parquet")
    is_tuned = F.col("mode") == "tuned"
    is_clustered = is_tuned & (F.col("repartition") > 0)
    # Too few rows per write task add startup overhead; too many underutilize the cluster.
    log_load = F.when(is_clustered, F.log(effective_rows / F.col("repartition") / 1e5))
    log_shuffle = F.log(F.col("shuffle_partitions") / _SPARK_DEFAULT_PARTITIONS)
    flags = [flag.cast("double") for flag in (is_json, is_tuned, is_clustered)]
    features = [
        log_size,
        size_hinge,
        *flags,
        *[flag * log_size for flag in flags],
        log_load,
        log_load * log_load,
        log_shuffle,
    ]
    features.append(F.col("invalid_output_path").isNotNull().cast("double"))
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


@dataclass(frozen=True)
class RuntimeModel:
    """A global regression on log runtime, plus an offset for each known dataset."""

    log_seconds: Column
    offsets: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> "RuntimeModel | None":
        """Train on deduplicated runs, or return None if there are none.

        The regression is fitted twice. The second fit downweights runs with large residuals.
        """
        workspace = Workspace(runs.sparkSession, "runtime")
        label = F.log(_clamp(F.col("runtime_seconds"), *_SECONDS_RANGE))
        examples = workspace.save(runs.withColumn("label", label))
        if examples.isEmpty():
            return None
        abs_residual = F.abs(F.col("label") - _fit_regression(examples, F.lit(1.0)))
        log_seconds = _fit_regression(
            examples, _TYPICAL_ERROR / F.greatest(abs_residual, F.lit(_TYPICAL_ERROR))
        )

        residual = _clamp(F.col("label") - log_seconds, -_LARGEST_ERROR, _LARGEST_ERROR)
        # Decimal sums are independent of row order, which keeps forecasts deterministic.
        offset = F.sum(residual.cast("decimal(12,9)")).cast("double") / (
            F.count("*") + _PRIOR_RUNS
        )
        offsets = examples.groupBy(data_set().alias("data_set")).agg(
            offset.alias("offset")
        )
        return cls(log_seconds, workspace.save(offsets))

    def with_offsets(self, runs: DataFrame) -> DataFrame:
        """Add the ``data_set`` and ``offset`` columns needed for :meth:`seconds`."""
        return lookup_join(
            runs.withColumn("data_set", data_set()), self.offsets, "data_set"
        )

    def seconds(self) -> Column:
        """Return the predicted runtime in seconds, which is always finite and positive."""
        forecast = F.exp(self.log_seconds + F.zeroifnull("offset"))
        return F.round(_clamp(forecast, *_SECONDS_RANGE), 2)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _fit_regression(examples: DataFrame, weight: Column) -> Column:
    """Fit a weighted ridge regression in one pass and return it as a column expression."""
    features = _feature_columns()
    training_df = examples.select(
        array_to_vector(F.array(features)).alias("features"),
        "label",
        weight.alias("weight"),
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(training_df)
    # Round because the last digits depend on task completion order.
    coefficients = (round(float(coef), 7) for coef in model.coefficients)
    terms = (feature * coef for feature, coef in zip(features, coefficients))
    return sum(terms, F.lit(round(model.intercept, 7)))


def backtest_runtimes(runs: DataFrame, cutoff: str) -> DataFrame:
    """Train on the runs before ``cutoff`` (e.g. ``20250301T000000Z``) and forecast the rest."""
    is_before_cutoff = F.col("timestamp_utc") < cutoff
    model = RuntimeModel.fit(runs.filter(is_before_cutoff).distinct())
    holdout_df = runs.filter(~is_before_cutoff).distinct()
    if model is None:
        forecast = F.lit(None).cast("double")
    else:
        holdout_df = model.with_offsets(holdout_df)
        forecast = model.seconds()
    return holdout_df.select(
        "run_id", "runtime_seconds", forecast.alias("predicted_seconds")
    )


def recommend_settings(runs: DataFrame) -> DataFrame:
    """Return the settings that minimize the predicted runtime of each dataset's next run.

    The next run is assumed to match the latest one, with the median input size of the last five.
    Candidate partition counts are powers of two within the range observed in the run log, and a
    setting keeps its current value unless changing it saves at least 3%.
    """
    runs = runs.distinct()
    model = RuntimeModel.fit(runs)
    next_runs = _estimate_next_runs(runs)
    if model is None:
        next_runs = next_runs.withColumn("data_set", data_set())
        forecast = F.lit(None).cast("double")
    else:
        next_runs = model.with_offsets(next_runs)
        forecast = model.seconds()

    candidates = next_runs.withColumns(
        {
            "current_seconds": forecast,
            **{f"current_{name}": F.col(name) for name in SETTINGS},
        }
    )
    for name, values in _get_candidate_values(runs).items():
        choices = F.array(F.col(name), *[F.lit(value) for value in values])
        candidates = candidates.withColumn(name, F.explode(F.array_distinct(choices)))
    candidates = candidates.withColumn(
        "repartition", F.when(F.col("mode") == "tuned", F.col("repartition"))
    ).withColumn("predicted_seconds", forecast)

    change_flags = (
        ~F.col(name).eqNullSafe(F.col(f"current_{name}")) for name in SETTINGS
    )
    n_changes = sum(flag.cast("int") for flag in change_flags)
    penalized_seconds = F.col("predicted_seconds") * (1 + _MIN_SAVING * n_changes)
    rank_window = Window.partitionBy("data_set").orderBy(penalized_seconds, *SETTINGS)
    best_df = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        "rank = 1"
    )
    return best_df.select(
        "data_set",
        F.col("input_rows").alias("expected_input_rows"),
        *SETTINGS,
        "predicted_seconds",
        *[f"current_{name}" for name in SETTINGS],
        "current_seconds",
        improvement_pct(F.col("current_seconds"), F.col("predicted_seconds")).alias(
            "saving_pct"
        ),
    )


def _estimate_next_runs(runs: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("data_set").orderBy(
        F.desc("timestamp_utc"), F.desc("run_id")
    )
    recent_runs = (
        runs.withColumn("data_set", data_set())
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= RECENT_RUNS)
    )
    config_columns = ("input_path", "output_path", "invalid_output_path", *SETTINGS)
    return (
        recent_runs.groupBy("data_set")
        .agg(
            F.min_by(F.struct(*config_columns), "age").alias("latest"),
            F.median("input_rows").cast("bigint").alias("input_rows"),
        )
        .select("latest.*", "input_rows")
    )


def _get_candidate_values(runs: DataFrame) -> dict[str, list]:
    """Return the candidate values for each setting, limited to the range seen in past runs."""
    partition_settings = SETTINGS[1:]
    observed = runs.agg(
        F.collect_set(F.when(F.col("mode").isin(*MODES), F.col("mode"))).alias("mode"),
        *[
            F.struct(F.min(F.when(F.col(name) > 0, F.col(name))), F.max(name)).alias(
                name
            )
            for name in partition_settings
        ],
    ).first()
    candidates = {"mode": sorted(observed.mode)}
    for name in partition_settings:
        low, high = observed[name]
        exponents = range(math.ceil(math.log2(low)), high.bit_length()) if low else ()
        candidates[name] = [2**exponent for exponent in exponents]
    return candidates
