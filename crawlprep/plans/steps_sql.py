"""DuckDB SQL queries giving the expected results for :mod:`crawlprep.plans.steps`."""

from crawlprep.plans.shared_sql import (
    DERIVED_COLUMNS,
    STANDARD_COLUMNS,
    blank,
    build_statement,
    normalize_whitespace_sql,
    strip_tags_sql,
)


def _per_fetch_sql(select_list: str, where: str = "true") -> str:
    return build_statement(
        f"SELECT doc_id, url, {select_list} FROM checked_fetches WHERE {where}"
    )


def _rule_violations_sql(error_code: str) -> str:
    predicate = f"is_ok AND list_contains(validation_errors, '{error_code}')"
    return _per_fetch_sql(f"fetch_timestamp, '{error_code}' AS error_code", predicate)


ALL_FETCHES = """
    SELECT * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at) FROM fetches"""
ALL_HEAD_CHECKS = "SELECT * FROM head_checks"
ALL_TEXT_FETCHES = "SELECT * FROM text_fetches"
FILLED_HTML_FEED = "SELECT *, NULL::VARCHAR AS raw_text FROM refetches"
STANDARD_FETCHES = f"SELECT {STANDARD_COLUMNS} FROM fetches"
SUCCESSFUL_FETCHES = _per_fetch_sql("fetch_timestamp, http_status", "is_ok")
BLANK_VALUES = _per_fetch_sql(
    ", ".join(
        f"{blank(c)} AS {c}_blank" for c in ("doc_id", "url", "raw_html", "raw_text")
    )
)

FULL_URLS = _per_fetch_sql("full_url")
DOMAINS = _per_fetch_sql(
    "domain, CASE WHEN url IS NOT NULL THEN host IS NULL END AS used_fallback"
)
STRIPPED_PAGES = _per_fetch_sql(f"{strip_tags_sql('raw_html')} AS stripped")
SELECTED_CONTENT = _per_fetch_sql("content")
NORMALIZED_PLAIN_TEXTS = _per_fetch_sql(
    f"{normalize_whitespace_sql('raw_text')} AS normalized"
)
TEXTS = _per_fetch_sql("content_source, text, content_length, content_hash")
CONTENT_LENGTHS = _per_fetch_sql("content_length")
CONTENT_HASHES = _per_fetch_sql("content_hash")
LANGUAGE_GUESSES = _per_fetch_sql("language_guess")
FETCH_TIMES = build_statement(
    "SELECT doc_id, fetch_timestamp, fetched_at, fetch_date FROM checked_fetches"
)
TEXT_FEED_DATES = """
    SELECT doc_id, fetch_timestamp, make_timestamp(fetch_timestamp * 1000000)::DATE AS fetch_date
    FROM text_fetches"""

ROWS_WITHOUT_ID = _rule_violations_sql("doc_id_missing")
ROWS_WITHOUT_URL = _rule_violations_sql("url_missing")
ROWS_WITHOUT_CONTENT = _rule_violations_sql("raw_content_missing")
ROWS_OF_ZERO_LENGTH = _rule_violations_sql("content_length_non_positive")
ROWS_WITHOUT_TEXT = _rule_violations_sql("text_empty")
ERROR_CODES = _per_fetch_sql("validation_errors", "is_ok")
VALIDITY_FLAGS = _per_fetch_sql("is_valid", "is_ok")
VALIDATED_FETCHES = _per_fetch_sql("validation_errors, is_valid", "is_ok")
VALID_FETCHES = _per_fetch_sql("fetch_timestamp", "is_valid")
INVALID_FETCHES = _per_fetch_sql(
    "fetch_timestamp, validation_errors", "is_ok AND NOT is_valid"
)

STRICTLY_VALIDATED_FETCHES = build_statement(f"""
    SELECT *, len(validation_errors) = 0 AS is_valid
    FROM (
        SELECT doc_id, url,
               validation_errors
               || CASE WHEN NOT {blank("url")} AND host IS NULL THEN ['url_malformed'] ELSE [] END
               || CASE WHEN fetch_date IS NULL THEN ['fetch_date_missing'] ELSE [] END
                   AS validation_errors
        FROM checked_fetches WHERE is_ok)""")

ROW_COUNTS = build_statement("""
    SELECT count(*) AS input_rows, count(*) FILTER (is_valid) AS output_rows,
           count(*) FILTER (is_ok AND NOT is_valid) AS invalid_rows,
           count(*) FILTER (is_valid AND doc_id IS NULL) AS null_doc_ids
    FROM checked_fetches""")

NARROW_QUARANTINE = build_statement(f"""
    SELECT {STANDARD_COLUMNS}, {DERIVED_COLUMNS}
    FROM checked_fetches WHERE is_ok AND NOT is_valid""")
