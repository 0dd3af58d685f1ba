"""Check that every deterministic plan returns the same result as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from crawlprep.plans import (
    curation,
    curation_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_result,
    force_salted_joins,
    run_duckdb_query,
)

REFERENCE_SQL = {
    curation.curate_baseline: curation_sql.PUBLISHED_DOCUMENTS,
    curation.curate_tuned: curation_sql.PUBLISHED_DOCUMENTS,
    curation.curate_jsonl: curation_sql.JSONL_DOCUMENTS,
    curation.curate_html_feed: curation_sql.HTML_FEED_DOCUMENTS,
    curation.curate_text_feed: curation_sql.TEXT_FEED_DOCUMENTS,
    curation.curate_all_feeds: curation_sql.DATES_OF_ALL_FEEDS,
    curation.scan_jsonl: curation_sql.JSONL_RECORDS,
    curation.quarantine_invalid_rows: curation_sql.QUARANTINED_ROWS,
    curation.rerun_after_stop: curation_sql.DATES_AFTER_RERUN,
    curation.count_gate: curation_sql.GATE_COUNTS,
    curation.quarantine_extra_fields: curation_sql.REJECTED_LINES,
    curation.curate_mixed_files: curation_sql.DATES_OF_MIXED_FILES,
    curation.roll_back_run: curation_sql.DATES_AROUND_ROLLBACK,
    steps.extract_domain: steps_sql.DOMAINS,
    steps.extract_text: steps_sql.TEXTS,
    steps.parse_fetch_time: steps_sql.FETCH_TIMES,
    steps.validate_documents: steps_sql.VALIDATED_FETCHES,
    steps.validate_with_added_rules: steps_sql.STRICTLY_VALIDATED_FETCHES,
    steps.scan_parquet: steps_sql.ALL_FETCHES,
    steps.require_columns: steps_sql.ALL_HEAD_CHECKS,
    steps.require_content: steps_sql.ALL_TEXT_FETCHES,
    steps.fill_content_columns: steps_sql.FILLED_HTML_FEED,
    steps.filter_http_ok: steps_sql.SUCCESSFUL_FETCHES,
    steps.project_input: steps_sql.STANDARD_FETCHES,
    steps.is_blank: steps_sql.BLANK_VALUES,
    steps.default_url_scheme: steps_sql.FULL_URLS,
    steps.strip_html: steps_sql.STRIPPED_PAGES,
    steps.select_content: steps_sql.SELECTED_CONTENT,
    steps.normalize_whitespace: steps_sql.NORMALIZED_PLAIN_TEXTS,
    steps.fetch_date: steps_sql.TEXT_FEED_DATES,
    steps.content_length: steps_sql.CONTENT_LENGTHS,
    steps.content_hash: steps_sql.CONTENT_HASHES,
    steps.language_placeholder: steps_sql.LANGUAGE_GUESSES,
    steps.rule_doc_id: steps_sql.ROWS_WITHOUT_ID,
    steps.rule_url: steps_sql.ROWS_WITHOUT_URL,
    steps.rule_raw_content: steps_sql.ROWS_WITHOUT_CONTENT,
    steps.rule_content_length: steps_sql.ROWS_OF_ZERO_LENGTH,
    steps.rule_text: steps_sql.ROWS_WITHOUT_TEXT,
    steps.validation_errors: steps_sql.ERROR_CODES,
    steps.is_valid: steps_sql.VALIDITY_FLAGS,
    steps.filter_valid: steps_sql.VALID_FETCHES,
    steps.filter_invalid: steps_sql.INVALID_FETCHES,
    steps.project_output: curation_sql.PUBLISHED_DOCUMENTS,
    steps.row_counts: steps_sql.ROW_COUNTS,
    steps.sink_partitioned: curation_sql.PUBLISHED_DOCUMENTS,
    steps.sink_quarantine: steps_sql.NARROW_QUARANTINE,
    maintenance.load_deliveries: maintenance_sql.DOCUMENTS_PER_DELIVERY,
    maintenance.backfill_dates: maintenance_sql.BACKFILLED_TABLE,
    maintenance.upsert_latest_documents: maintenance_sql.LATEST_DOCUMENTS,
    maintenance.remove_gone_pages: maintenance_sql.DOCUMENTS_NOT_GONE,
    maintenance.replay_quarantine: maintenance_sql.REPAIRED_ROWS,
    maintenance.expire_old_dates: maintenance_sql.DATES_AFTER_RETENTION,
    maintenance.read_date_range: maintenance_sql.SERVED_WEEK,
    maintenance.audit_published_table: maintenance_sql.VIOLATIONS_PER_DATE,
    maintenance.repair_published_table: maintenance_sql.REPAIRED_DOCUMENTS,
    maintenance.rows_beyond_repair: maintenance_sql.UNREPAIRABLE_ROWS,
    maintenance.redate_documents: maintenance_sql.REDATED_DOCUMENTS,
    maintenance.export_changed_dates: maintenance_sql.EXPORT_ACTIONS,
    reports.check_input_columns: reports_sql.INPUT_VERDICTS,
    reports.input_column_profile: reports_sql.COLUMN_PROFILE,
    reports.jsonl_field_drift: reports_sql.JSONL_FIELD_TYPES,
    reports.content_source_profile: reports_sql.CONTENT_SOURCES,
    reports.delivery_lag_report: reports_sql.DELIVERY_LAGS,
    reports.daily_funnel: reports_sql.DAILY_FUNNEL,
    reports.error_code_breakdown: reports_sql.ERRORS_PER_DATE,
    reports.status_rollup: reports_sql.STATUS_ROLLUP,
    reports.invalid_rate_alerts: reports_sql.INVALID_RATE_ALERTS,
    reports.doc_id_conflicts: reports_sql.SHARED_IDS,
    reports.content_length_distribution: reports_sql.LENGTH_DISTRIBUTION,
    reports.domain_scorecard: reports_sql.DOMAIN_SCORECARD,
    reports.url_defect_report: reports_sql.URL_DEFECTS,
    reports.top_domains_per_day: reports_sql.TOP_DOMAINS,
    reports.domain_outages: reports_sql.DOMAIN_OUTAGES,
    reports.site_freshness: reports_sql.SITE_FRESHNESS,
    reports.content_version_history: reports_sql.CONTENT_VERSIONS,
    reports.crawl_diff: reports_sql.CRAWL_DIFFERENCES,
    reports.failed_fetch_recovery: reports_sql.FAILURE_RECOVERIES,
    reports.resolve_redirects: reports_sql.FINAL_REDIRECT_TARGETS,
    reports.document_identity_groups: reports_sql.IDENTITY_GROUPS,
    reports.listing_layout_stats: reports_sql.LAYOUT_PER_ROOT,
    reports.output_health: reports_sql.OUTPUT_HEALTH,
    reports.snapshot_health: reports_sql.SNAPSHOT_HEALTH,
    reports.listing_leftovers: reports_sql.LEFTOVERS,
    reports.small_file_report: reports_sql.SMALL_FILES,
    reports.tuning_improvement: reports_sql.TUNING_IMPROVEMENTS,
    reports.run_regressions: reports_sql.RUN_REGRESSIONS,
    streams.stream_curate: curation_sql.PUBLISHED_DOCUMENTS,
    streams.stream_jsonl_intake: streams_sql.LINES_PER_FILE,
    streams.stream_extra_fields: curation_sql.REJECTED_LINES,
    streams.stream_hourly_quality: streams_sql.HOURLY_QUALITY,
    streams.stream_url_status: streams_sql.URL_STATES,
    streams.stream_drop_redeliveries: streams_sql.DISTINCT_RECORDS,
    streams.stream_crawl_sessions: streams_sql.SITE_VISITS,
    streams.stream_gone_alerts: streams_sql.GONE_ALERTS,
}

EMPTY_INPUT_PLANS = [
    curation.curate_baseline,
    curation.count_gate,
    curation.roll_back_run,
    maintenance.load_deliveries,
    maintenance.repair_published_table,
    maintenance.rows_beyond_repair,
    maintenance.redate_documents,
    maintenance.export_changed_dates,
    reports.input_column_profile,
    reports.status_rollup,
    reports.resolve_redirects,
    streams.stream_url_status,
]


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


def run_plans_concurrently(request, input_dir: str, spark_conf: dict) -> dict:
    """Run the plans of the selected tests that use the calling fixture and return a future per plan.

    Small jobs spend most of their time on Spark planning and scheduling, so they run concurrently.
    """
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_plan(plan):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return plan(session, input_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            plan: pool.submit(run_plan, plan)
            for plan in (t.callspec.params["plan"] for t in tests)
        }


@pytest.fixture(scope="module")
def on_the_crawl(request, data_dir):
    return run_plans_concurrently(request, data_dir, {})


@pytest.fixture(scope="module")
def on_awkward_rows(request, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        force_salted_joins(patch)
        spark_conf = {
            **LARGE_SCALE_CONF,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
        return run_plans_concurrently(request, awkward_dir, spark_conf)


@parametrize_plans(REFERENCE_SQL)
def test_plan_matches_sql(on_the_crawl, data_dir, plan):
    assert_same_result(
        on_the_crawl[plan].result(), run_duckdb_query(data_dir, REFERENCE_SQL[plan])
    )


@parametrize_plans(REFERENCE_SQL)
def test_plan_matches_sql_on_edge_cases(on_awkward_rows, awkward_dir, plan):
    expected = run_duckdb_query(awkward_dir, REFERENCE_SQL[plan])
    assert expected.num_rows
    assert_same_result(on_awkward_rows[plan].result(), expected)


@parametrize_plans(EMPTY_INPUT_PLANS)
def test_plan_matches_sql_on_empty_input(spark, data_dir, tmp_path, plan):
    for table in ("fetches", "refetches", "sites", "stored_documents"):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(f"{data_dir}/{filename}").empty_table(), tmp_path / filename
        )
    result = plan(spark, str(tmp_path)).toArrow()
    assert_same_result(result, run_duckdb_query(str(tmp_path), REFERENCE_SQL[plan]))
