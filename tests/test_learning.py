"""Test the runtime and fetch risk models, evaluating them on held-out data."""

import bisect
import math
import random
import statistics

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crawlprep.learning import fetch_risk, runtime
from crawlprep.plans import reports
from crawlprep.plans.shared_sql import build_statement
from crawlprep.schema import RUN_SUMMARY_SCHEMA
from crawlprep.sources.fetches import read_table
from tests.helpers import (
    collect_multiset,
    make_fetch,
    create_fetches_df,
    create_df,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)


def compute_roc_auc(scored_rows: list[dict]) -> float:
    negatives = sorted(row["risk"] for row in scored_rows if not row["wasted"])
    positives = [row["risk"] for row in scored_rows if row["wasted"]]
    doubled_u_statistic = sum(
        bisect.bisect_left(negatives, r) + bisect.bisect_right(negatives, r)
        for r in positives
    )
    return doubled_u_statistic / 2 / len(negatives) / len(positives)


def test_runtime_forecasts_are_accurate_on_holdout_runs(spark, data_dir):
    forecasts = collect_tuples(reports.learn_runtime(spark, data_dir))
    holdout_sql = f"""SELECT DISTINCT run_id, runtime_seconds FROM run_log
                WHERE timestamp_utc >= '{reports.RUNTIME_TRAINING_END}'"""
    assert sorted(row[:2] for row in forecasts) == sorted(
        collect_tuples(run_duckdb_query(data_dir, holdout_sql))
    )
    assert (
        statistics.median(
            abs(predicted / actual - 1) for _, actual, predicted in forecasts
        )
        < 0.15
    )


def test_runtime_forecasts_have_no_target_leakage(spark, data_dir):
    runs_df = read_table(spark, data_dir, "run_log")
    cutoff = reports.RUNTIME_TRAINING_END
    outcome_columns = (
        "runtime_seconds",
        "output_rows",
        "invalid_rows",
        "output_files_count",
    )
    is_training = F.col("timestamp_utc") < cutoff
    masked_df = runs_df.withColumns(
        {c: F.when(is_training, F.col(c)).otherwise(1) for c in outcome_columns}
    )
    original_forecasts, masked_forecasts = (
        collect_multiset(
            runtime.backtest_runtimes(df, cutoff), "run_id", "predicted_seconds"
        )
        for df in (runs_df, masked_df.repartition(5))
    )
    assert original_forecasts == masked_forecasts


@pytest.mark.parametrize("training_runs", [0, 1, 200])
def test_runtime_forecasts_handle_edge_case_logs(spark, awkward_dir, training_runs):
    runs_df = read_table(spark, awkward_dir, "run_log")
    cutoff = reports.RUNTIME_TRAINING_END
    train_df = (
        runs_df.filter(F.col("timestamp_utc") < cutoff)
        .orderBy("run_id")
        .limit(training_runs)
    )
    holdout_df = runs_df.filter(F.col("timestamp_utc") >= cutoff)
    outliers_df = holdout_df.withColumns(
        {"input_rows": F.lit(2**62), "output_path": F.lit("new")}
    )
    combined_df = train_df.union(holdout_df).union(outliers_df)
    forecasts = collect_multiset(
        runtime.backtest_runtimes(combined_df, cutoff), "predicted_seconds"
    )
    assert forecasts
    assert all(
        0 < predicted < math.inf if training_runs else predicted is None
        for predicted in forecasts
    )


def test_recommends_optimal_settings_for_known_cost_curve(spark):
    """Use a synthetic run log where tuned mode is faster, and fastest at 100,000 rows per write task."""
    rng, run_log = random.Random(1), []
    dataset_sizes = {"small": 1_500_000, "large": 12_700_000}
    for run_id in range(600):
        name = rng.choice(list(dataset_sizes))
        row_count = (
            dataset_sizes[name]
            if run_id > 500
            else int(dataset_sizes[name] * rng.uniform(0.5, 2))
        )
        task_count = (
            None if run_id > 500 else rng.choice([None, 8, 16, 32, 64, 128, 256])
        )
        cost_factor = (
            0.5 * math.exp(0.2 * math.log(row_count / task_count / 1e5) ** 2)
            if task_count
            else 1
        )
        run_log.append(
            {
                "run_id": run_id,
                "mode": "tuned" if task_count else "baseline",
                "input_path": f"/{name}/in.jsonl",
                "output_path": f"/{name}/out",
                "input_rows": row_count,
                "runtime_seconds": row_count
                / 1e4
                * cost_factor
                * rng.uniform(0.95, 1.05),
                "shuffle_partitions": (
                    200 if run_id > 500 else rng.choice([32, 200, 400])
                ),
                "repartition": task_count,
                "timestamp_utc": f"20250301T{run_id:06d}Z",
            }
        )
    runs_df = create_df(spark, run_log, f"run_id bigint, {RUN_SUMMARY_SCHEMA.toDDL()}")
    recommendations_df = runtime.recommend_settings(runs_df)
    assert collect_multiset(
        recommendations_df, "data_set", *runtime.SETTINGS, F.round("saving_pct", -1)
    ) == {
        ("/small", "tuned", 200, 16, 50): 1,
        ("/large", "tuned", 200, 128, 50): 1,
    }
    assert runtime.recommend_settings(runs_df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_recommendations_cover_every_dataset_with_non_negative_savings(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    recommendations = collect_dicts(reports.tuning_advice(spark, folder))
    datasets_sql = "SELECT DISTINCT regexp_replace(rtrim(output_path, '/'), '/?[^/]*$', '') FROM run_log"
    assert sorted((row["data_set"],) for row in recommendations) == sorted(
        collect_tuples(run_duckdb_query(folder, datasets_sql))
    )
    for row in recommendations:
        assert row["saving_pct"] >= 0
        assert row["mode"] == "tuned" or row["repartition"] is None


def test_fetch_risk_meets_auc_threshold_on_holdout_fetches(spark, larger_data_dir):
    scored_df = reports.learn_fetch_risk(spark, larger_data_dir)
    holdout_sql = build_statement(
        f"""SELECT doc_id, url, fetch_timestamp, NOT is_valid FROM checked_fetches
                          WHERE fetch_date >= '{reports.RISK_TRAINING_END}'"""
    )
    assert sorted(map(repr, collect_tuples(scored_df.drop("risk")))) == sorted(
        map(repr, collect_tuples(run_duckdb_query(larger_data_dir, holdout_sql)))
    )
    scored_rows = collect_dicts(scored_df)
    assert all(0 <= row["risk"] <= 1 for row in scored_rows)
    assert compute_roc_auc(scored_rows) > 0.7


def test_fetch_risk_trains_until_loss_converges(spark, data_dir):
    train_df = read_table(spark, data_dir, "fetches").selectExpr(
        "url", "site_id", "NOT http_status <=> 200 AS wasted"
    )
    regression = fetch_risk.FetchRiskModel.fit(
        train_df, weights=2**12, tolerance=1e-5
    ).regression
    losses = regression.summary.objectiveHistory
    assert regression.summary.totalIterations > 12 and regression.numFeatures == 2**12
    assert losses[-2] - losses[-1] < 1e-5 < losses[11] - losses[-1]


def test_fetch_risk_has_no_target_leakage(spark, awkward_dir):
    fetches_df = read_table(spark, awkward_dir, "fetches")
    cutoff = reports.RISK_TRAINING_END
    is_holdout = F.col("fetch_timestamp").rlike("^2025-03-2[6-9]")
    masked_df = fetches_df.withColumn(
        "http_status", F.when(~is_holdout, F.col("http_status"))
    )
    original_scores, masked_scores = (
        collect_multiset(
            fetch_risk.backtest_fetch_risk(df, cutoff), "url", "fetch_timestamp", "risk"
        )
        for df in (fetches_df, masked_df)
    )
    assert original_scores == masked_scores


@pytest.mark.parametrize(
    "history, risk", [([], 0.5), ([make_fetch(time="2025-03-01")] * 2, 0.25)]
)
def test_fetch_risk_handles_training_data_without_failures(spark, history, risk):
    fetches_df = create_fetches_df(
        spark, *history, make_fetch(time="2025-03-30")
    ).withColumn("site_id", F.lit(1))
    scored_df = fetch_risk.backtest_fetch_risk(fetches_df, reports.RISK_TRAINING_END)
    assert collect_multiset(scored_df, "wasted", "risk") == {(False, risk): 1}


def test_fetch_risk_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    history = [
        ("https://up.example/a", 1, False),
        ("https://down.example/b", 2, True),
    ] * 20
    train_df = spark.createDataFrame(history, "url string, site_id int, wasted boolean")
    scored_rows = collect_dicts(fetch_risk.FetchRiskModel.fit(train_df).score(train_df))
    assert len(scored_rows) == len(history)
    assert all(
        row["risk"] > 0.8 if row["wasted"] else row["risk"] < 0.2 for row in scored_rows
    )


def test_fetch_risk_fits_only_active_features_and_matches_full_model(spark):
    train_df = spark.range(600, numPartitions=1).selectExpr(
        "id",
        "concat('https://host', id % 50, '.example/part', id % 3, '/page') AS url",
        "id % 5 AS site_id",
        "id % 50 < 10 OR id % 7 = 0 AS wasted",
    )
    model = fetch_risk.FetchRiskModel.fit(train_df)
    # Features: 50 hosts, 3 path sections, 5 sites and a URL-present indicator.
    assert model.regression.numFeatures <= 59

    unseen_df = train_df.withColumns(
        {"id": train_df.id + 600, "url": F.concat(F.lit("new"), train_df.id)}
    )
    compact_scores, full_scores = (
        {
            row["id"]: row["risk"]
            for row in collect_dicts(fitted_model.score(train_df.union(unseen_df)))
        }
        for fitted_model in (
            model,
            fetch_risk.FetchRiskModel.fit(train_df, weights=model.n_slots),
        )
    )
    assert len(compact_scores) == 1_200 and compact_scores == pytest.approx(
        full_scores, abs=2e-6
    )
