"""DuckDB SQL queries that define the expected results of :mod:`crawlprep.plans.curation`."""

from crawlprep.plans.shared_sql import (
    DERIVED_COLUMNS,
    DOCUMENT_COLUMNS,
    STANDARD_COLUMNS,
    blank,
    build_statement,
)

PUBLISHED_DOCUMENTS = build_statement(
    f"SELECT {DOCUMENT_COLUMNS} FROM checked_fetches WHERE is_valid"
)

HTML_FEED_DOCUMENTS = build_statement(
    f"SELECT {DOCUMENT_COLUMNS} FROM checked_refetches WHERE is_valid"
)

TEXT_FEED_DOCUMENTS = build_statement(
    f"SELECT {DOCUMENT_COLUMNS} FROM checked_text_fetches WHERE is_valid"
)

JSONL_DOCUMENTS = build_statement(
    f"SELECT {DOCUMENT_COLUMNS} FROM checked_lines WHERE is_valid"
)

JSONL_RECORDS = build_statement(
    f"SELECT {STANDARD_COLUMNS}, is_broken FROM checked_lines WHERE NOT is_blank"
)

QUARANTINED_ROWS = build_statement(f"""
    SELECT {STANDARD_COLUMNS}, site_id, redirect_to,
           make_timestamp(epoch_us(delivered_at)) AS delivered_at, {DERIVED_COLUMNS}
    FROM checked_fetches WHERE is_ok AND NOT is_valid""")

REJECTED_LINES = build_statement("""
    SELECT * FROM (
        SELECT doc_id, url, (record ->> 'attempt')::BIGINT AS attempt,
               record ->> '$.headers.etag' AS etag,
               (record -> '$.headers.vary')::VARCHAR[] AS vary,
               validation_errors || if(attempt > 2, ['too_many_attempts'], []) AS validation_errors
        FROM checked_lines WHERE is_ok)
    WHERE len(validation_errors) > 0""")


def _output_counts_per_date_sql(*feeds: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT fetch_date, is_valid, content_length FROM checked_{feed} WHERE is_ok"
        for feed in feeds
    )
    return f"""
    SELECT fetch_date, count(*) FILTER (is_valid) AS documents,
           coalesce(sum(content_length) FILTER (is_valid), 0)::BIGINT AS total_length,
           count(*) FILTER (NOT is_valid) AS quarantined
    FROM ({union_sql}) GROUP BY fetch_date"""


DATES_AFTER_RERUN = build_statement(_output_counts_per_date_sql("refetches"))

DATES_OF_MIXED_FILES = build_statement(
    _output_counts_per_date_sql("fetches", "refetches", "text_fetches")
)

_PUBLISHED_FEEDS = {
    "first": "fetches",
    "failed": "fetches",
    "second": "refetches",
    "restored": "fetches",
}

DATES_AROUND_ROLLBACK = build_statement(
    " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, * FROM ({_output_counts_per_date_sql(feed)})"
        for stage, feed in _PUBLISHED_FEEDS.items()
    )
)

_PASS_CONDITIONS = {
    "default": "is_valid",
    "no_id_rule": f"is_ok AND NOT {blank('url')} AND NOT {blank('text')}",
}

GATE_COUNTS = build_statement(
    " UNION ALL ".join(
        f"""
        SELECT '{rule_set}' AS rule_set, count(*) AS input_rows,
               count(*) FILTER (passes) AS output_rows,
               count(*) FILTER (is_ok AND NOT passes) AS invalid_rows,
               count(*) FILTER (passes AND doc_id IS NULL) AS null_doc_ids,
               null_doc_ids = 0 AND output_rows <= input_rows AS passed
        FROM (SELECT *, {condition} AS passes FROM checked_fetches)"""
        for rule_set, condition in _PASS_CONDITIONS.items()
    )
)

DATES_OF_ALL_FEEDS = build_statement("""
    SELECT fetch_date, count(*) AS documents, sum(content_length)::BIGINT AS total_length,
           count(DISTINCT doc_id) AS distinct_ids
    FROM (
        SELECT doc_id, fetch_date, content_length, is_valid FROM checked_fetches UNION ALL
        SELECT doc_id, fetch_date, content_length, is_valid FROM checked_refetches UNION ALL
        SELECT doc_id, fetch_date, content_length, is_valid FROM checked_text_fetches UNION ALL
        SELECT doc_id, fetch_date, content_length, is_valid FROM checked_lines)
    WHERE is_valid GROUP BY fetch_date""")
