"""Entry points that run the library's reports and models on the tables in a data directory."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crawlprep.learning import fetch_risk, runtime
from crawlprep.reports import (
    domains,
    history,
    inputs,
    layout,
    links,
    quality,
    revisits,
    runs,
    sketches,
)
from crawlprep.reports.leftovers import find_leftover_paths
from crawlprep.sources.fetches import read_table
from crawlprep.storage.workspace import Workspace

CANDIDATE_INPUTS = (
    "fetches",
    "refetches",
    "text_fetches",
    "head_checks",
    "pages",
    "documents",
)
FRESHNESS_AS_OF = datetime(2025, 3, 29, tzinfo=timezone.utc)
RUNTIME_TRAINING_END = "20250301T000000Z"
RISK_TRAINING_END = date(2025, 3, 22)


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def check_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables are valid job inputs and which columns the others are missing."""
    return inputs.check_inputs(
        {name: read_table(spark, data_dir, name) for name in CANDIDATE_INPUTS}
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main crawl's standard columns: nulls, blanks, distinct values and sizes."""
    return inputs.column_profile(read_table(spark, data_dir, "fetches"))


def jsonl_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSONL schema drift: each field, its value types and the files it appears in."""
    return inputs.field_types(read_table(spark, data_dir, "fetch_lines"))


def content_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text's source column and the share of characters retained, per media type."""
    return inputs.content_sources(read_table(spark, data_dir, "fetches"))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and the number of distinct fetch dates per delivery date."""
    return inputs.delivery_lags(read_table(spark, data_dir, "fetches"))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, quarantined and published rows per fetch date."""
    return quality.daily_funnel(read_table(spark, data_dir, "fetches"))


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by error code and fetch date."""
    return quality.error_code_breakdown(read_table(spark, data_dir, "fetches"))


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all fetches by site category and HTTP status class, with subtotals."""
    return quality.status_rollup(*_read_tables(spark, data_dir, "fetches", "sites"))


def invalid_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a site's invalid document rate spiked."""
    return quality.invalid_rate_alerts(read_table(spark, data_dir, "fetches"))


def doc_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``doc_id`` values among published documents."""
    return quality.doc_id_conflicts(read_table(spark, data_dir, "fetches"))


def content_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of published document lengths, separately for HTML and plain text."""
    return quality.length_distribution(read_table(spark, data_dir, "fetches"))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 quarantined rows per combination of error codes for manual review."""
    return quality.review_sample(read_table(spark, data_dir, "fetches"))


def domain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful fetches and valid documents per domain."""
    return domains.domain_scorecard(read_table(spark, data_dir, "fetches"))


def url_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group malformed URLs by defect and count the documents left with an invalid domain."""
    return domains.url_defects(read_table(spark, data_dir, "fetches"))


def top_domains_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 domains by document count for each fetch date."""
    return domains.top_domains_per_day(read_table(spark, data_dir, "fetches"))


def domain_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive fetch failures for each domain."""
    return domains.domain_outages(read_table(spark, data_dir, "fetches"))


def site_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each listed site's total and stale URLs as of the end of the main crawl."""
    return domains.site_freshness(
        *_read_tables(spark, data_dir, "fetches", "sites"), FRESHNESS_AS_OF
    )


def revisit_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed site's page change rate and whether to revisit it more or less often."""
    return revisits.revisit_advice(*_read_tables(spark, data_dir, "fetches", "sites"))


def content_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's version history across both crawls and save it as a table."""
    versions_df = history.version_history(
        *_read_tables(spark, data_dir, "fetches", "refetches")
    )
    return Workspace(spark, "history").save(versions_df, "versions")


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify URLs as added, changed, unchanged, failed or not revisited in the later crawl."""
    return history.crawl_diff(*_read_tables(spark, data_dir, "fetches", "refetches"))


def failed_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery time, if any, of each transient failure in the main crawl."""
    return history.failure_recovery(
        *_read_tables(spark, data_dir, "fetches", "refetches")
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain in the main crawl to its final URL."""
    return links.resolve_redirects(read_table(spark, data_dir, "fetches"))


def document_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the document IDs of both crawls into connected components linked by shared URLs."""
    return links.identity_groups(*_read_tables(spark, data_dir, "fetches", "refetches"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs and texts per day, per week and overall from saved daily sketches."""
    daily_sketches_df = sketches.daily_sketches(read_table(spark, data_dir, "fetches"))
    return sketches.distinct_counts(
        Workspace(spark, "sketches").save(daily_sketches_df, "daily")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of document length per domain."""
    return sketches.length_quantiles(read_table(spark, data_dir, "fetches"))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent domains in the main crawl, with estimated row counts."""
    return sketches.estimate_frequent_domains(read_table(spark, data_dir, "fetches"))


def listing_layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, partition directories and bytes for each output path in the run log."""
    return layout.listing_layout(
        *_read_tables(spark, data_dir, "run_log", "output_files")
    )


def output_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each output directory still matches what its latest run recorded."""
    return layout.output_health(
        *_read_tables(spark, data_dir, "run_log", "output_files")
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check output health on the earlier listing, taken when most directories were unmodified."""
    return layout.output_health(
        *_read_tables(spark, data_dir, "run_log", "output_snapshot")
    )


def listing_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths a cleanup would delete from all past outputs, using one storage listing."""
    listing_df = read_table(spark, data_dir, "output_files").distinct()
    return find_leftover_paths(listing_df)


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partition directories of past outputs need compaction."""
    return layout.small_files(read_table(spark, data_dir, "output_files"))


def tuning_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tuned mode's savings over baseline for each input that ran in both modes."""
    return runs.tuning_improvement(read_table(spark, data_dir, "run_log"))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that were much slower per row than the immediately preceding runs."""
    return runs.run_regressions(read_table(spark, data_dir, "run_log"))


def learn_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the runtimes of the March runs with a model trained on earlier months."""
    return runtime.backtest_runtimes(
        read_table(spark, data_dir, "run_log"), RUNTIME_TRAINING_END
    )


def tuning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend settings for each dataset's next run and estimate the time saved."""
    return runtime.recommend_settings(read_table(spark, data_dir, "run_log"))


def learn_fetch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fetch risk for the crawl's last week with a model trained on earlier weeks."""
    return fetch_risk.backtest_fetch_risk(
        read_table(spark, data_dir, "fetches"), RISK_TRAINING_END
    )
