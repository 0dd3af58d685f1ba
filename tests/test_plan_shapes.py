"""Check physical plans for performance regressions that run times on small inputs would not show."""

import re

import pytest

from crawlprep.plans import curation, reports, steps
from tests.helpers import get_physical_plan

TEXT_EXTRACTION_PATTERN = r"regexp_replace\(CASE WHEN"


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {
        field.split(":")[0]
        for schema in schemas
        for field in schema.split(",")
        if field
    }


@pytest.fixture(autouse=True)
def whole_plans(configure):
    limit_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    configure(dict.fromkeys(limit_keys, 10_000))


def test_enrichment_runs_in_one_jvm_stage_and_extracts_text_once(spark, data_dir):
    plan = get_physical_plan(steps.project_output(spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(http_status,200)" in plan
    assert len(re.findall(TEXT_EXTRACTION_PATTERN, plan)) == 1
    assert not get_scanned_columns(plan) & {
        "content_type",
        "site_id",
        "redirect_to",
        "delivered_at",
    }


def test_jsonl_scan_parses_each_line_once(spark, data_dir):
    assert (
        get_physical_plan(curation.scan_jsonl(spark, data_dir)).count("from_json") == 1
    )


@pytest.mark.parametrize(
    "plan",
    [
        steps.validate_documents,
        steps.row_counts,
        reports.error_code_breakdown,
        reports.top_domains_per_day,
        reports.invalid_rate_alerts,
        reports.site_freshness,
        reports.quarantine_review_sample,
    ],
    ids=lambda plan: plan.__name__,
)
def test_validation_only_plans_skip_text_extraction(spark, data_dir, plan):
    assert "regexp_replace" not in get_physical_plan(plan(spark, data_dir))


@pytest.mark.parametrize(
    "plan",
    [reports.daily_funnel, reports.domain_scorecard, reports.content_source_profile],
    ids=lambda plan: plan.__name__,
)
def test_content_length_reports_scan_and_extract_text_once(spark, data_dir, plan):
    physical_plan = get_physical_plan(plan(spark, data_dir))
    assert (
        physical_plan.count("FileScan")
        == len(re.findall(TEXT_EXTRACTION_PATTERN, physical_plan))
        == 1
    )


@pytest.mark.parametrize(
    "plan",
    [reports.status_rollup, reports.approx_heavy_domains],
    ids=lambda plan: plan.__name__,
)
def test_url_reports_prune_content_columns(spark, data_dir, plan):
    allowed_columns = {"url", "http_status", "site_id", "category"}
    assert (
        get_scanned_columns(get_physical_plan(plan(spark, data_dir))) <= allowed_columns
    )


@pytest.mark.parametrize(
    "plan",
    [reports.top_domains_per_day, reports.quarantine_review_sample],
    ids=["top", "sample"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(plan(spark, data_dir))
    )
