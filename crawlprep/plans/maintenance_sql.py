"""DuckDB SQL queries that define the expected results of :mod:`crawlprep.plans.maintenance`."""

from crawlprep.plans.shared_sql import (
    DOCUMENT_COLUMNS,
    blank,
    extract_domain_sql,
    build_statement,
    normalize_whitespace_sql,
)

DOCUMENTS_PER_DELIVERY = build_statement("""
    SELECT date_trunc('week', make_timestamp(epoch_us(delivered_at)))::DATE AS delivery_week,
           fetch_date, count(*) AS documents, sum(content_length)::BIGINT AS total_length
    FROM checked_fetches WHERE is_valid GROUP BY ALL""")

BACKFILLED_TABLE = build_statement("""
    SELECT doc_id, url, fetch_date, content_hash FROM checked_fetches
    WHERE is_valid AND (fetch_date BETWEEN '2025-03-26' AND '2025-03-31') IS NOT TRUE
    UNION ALL
    SELECT doc_id, url, fetch_date, content_hash FROM checked_refetches
    WHERE is_valid AND fetch_date BETWEEN '2025-03-26' AND '2025-03-31'""")

LATEST_DOCUMENTS = build_statement(
    """
    SELECT * FROM (
        SELECT doc_id, url, fetched_at, content_length, content_hash
        FROM checked_fetches WHERE is_valid
        UNION ALL
        SELECT doc_id, url, fetched_at, content_length, content_hash
        FROM checked_refetches WHERE is_valid)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY doc_id ORDER BY fetched_at DESC NULLS LAST, content_hash DESC, url DESC)"""
)

DOCUMENTS_NOT_GONE = build_statement("""
    WITH latest AS (
        SELECT * FROM timed_head_checks WHERE fetched_at IS NOT NULL
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url)),
    gone AS (
        SELECT url, max(fetched_at)::DATE AS gone_on FROM latest GROUP BY url
        HAVING bool_and(coalesce(http_status IN (404, 410), false)))
    SELECT doc_id, url, fetch_date, content_hash FROM checked_fetches AS d
    WHERE is_valid AND NOT EXISTS (
        SELECT 1 FROM gone
        WHERE gone.url = d.url AND (d.fetch_date IS NULL OR d.fetch_date < gone_on))""")

REPAIRED_ROWS = build_statement(f"""
    WITH known AS (
        SELECT url, min(doc_id) AS known_id FROM checked_fetches WHERE is_valid
        GROUP BY url HAVING count(DISTINCT doc_id) = 1),
    repaired AS (
        SELECT CASE WHEN {blank("doc_id")} THEN coalesce(known_id, doc_id) ELSE doc_id END
                   AS doc_id,
               url,
               CASE WHEN text IS DISTINCT FROM '' THEN text
                    WHEN NOT {blank("raw_text")} THEN {normalize_whitespace_sql("raw_text")} END AS text
        FROM checked_fetches LEFT JOIN known USING (url) WHERE is_ok AND NOT is_valid)
    SELECT doc_id, url, sha256(text) AS content_hash,
           NOT ({blank("doc_id")} OR {blank("url")} OR {blank("text")}) AS recovered
    FROM repaired""")

DATES_AFTER_RETENTION = build_statement("""
    SELECT fetch_date, coalesce(fetch_date < '2025-03-15', false) AS expired,
           count(*) AS documents_before,
           CASE WHEN expired THEN 0 ELSE count(*) END AS documents_after
    FROM checked_fetches WHERE is_valid GROUP BY fetch_date""")

SERVED_WEEK = build_statement(f"""
    SELECT {DOCUMENT_COLUMNS} FROM checked_fetches
    WHERE is_valid AND fetch_date BETWEEN '2025-03-10' AND '2025-03-16'""")

VIOLATIONS_PER_DATE = f"""
    SELECT *, blank_values + untidy_texts + wrong_domains + wrong_lengths + wrong_hashes
                  + marked_invalid = 0 AS is_sound
    FROM (
        SELECT fetch_date, count(*) AS documents,
               count(*) FILTER ({blank("doc_id")} OR {blank("url")} OR {blank("text")})
                   AS blank_values,
               count(*) FILTER (text <> {normalize_whitespace_sql("text")}) AS untidy_texts,
               count(*) FILTER (domain IS DISTINCT FROM {extract_domain_sql("url")}) AS wrong_domains,
               count(*) FILTER (content_length IS DISTINCT FROM length(text)) AS wrong_lengths,
               count(*) FILTER (content_hash IS DISTINCT FROM sha256(text)) AS wrong_hashes,
               count(*) FILTER ((is_valid AND len(validation_errors) = 0) IS NOT TRUE)
                   AS marked_invalid
        FROM stored_documents GROUP BY fetch_date)"""

_REVALIDATED_DOCUMENTS = f"""
    SELECT *, list_filter([
        CASE WHEN {blank("doc_id")} THEN 'doc_id_missing' END,
        CASE WHEN {blank("url")} THEN 'url_missing' END,
        CASE WHEN {blank(normalize_whitespace_sql("text"))} THEN 'text_empty' END,
        CASE WHEN (content_length = length(text) OR content_hash = sha256(text)) IS NOT TRUE
             THEN 'text_unverified' END
    ], lambda code: code IS NOT NULL) AS repair_errors
    FROM stored_documents"""

REPAIRED_DOCUMENTS = f"""
    SELECT doc_id, url, {extract_domain_sql("url")} AS domain, fetch_date, tidy AS text,
           length(tidy)::INT AS content_length, sha256(tidy) AS content_hash, language_guess,
           true AS is_valid, repair_errors AS validation_errors
    FROM (SELECT *, {normalize_whitespace_sql("text")} AS tidy FROM ({_REVALIDATED_DOCUMENTS}))
    WHERE len(repair_errors) = 0"""

UNREPAIRABLE_ROWS = f"""
    SELECT {DOCUMENT_COLUMNS}, repair_errors FROM ({_REVALIDATED_DOCUMENTS})
    WHERE len(repair_errors) > 0"""

REDATED_DOCUMENTS = build_statement(f"""
    SELECT {DOCUMENT_COLUMNS} FROM (
        SELECT * REPLACE (
            CASE WHEN fetch_date IS NULL OR abs(fetch_date - delivered_on) > 31
                 THEN delivered_on ELSE fetch_date END AS fetch_date)
        FROM (SELECT *, make_timestamp(epoch_us(delivered_at))::DATE AS delivered_on
              FROM checked_fetches WHERE is_valid))""")

EXPORT_ACTIONS = build_statement("""
    WITH earlier AS (SELECT fetch_date, doc_id, url, text FROM checked_fetches WHERE is_valid),
    later AS (
        SELECT * FROM earlier
        WHERE fetch_date IS NULL OR fetch_date BETWEEN '2025-03-15' AND '2025-03-25'
           OR fetch_date > '2025-03-31'
        UNION ALL
        SELECT fetch_date, doc_id, url, text FROM checked_refetches
        WHERE is_valid AND fetch_date BETWEEN '2025-03-26' AND '2025-03-31'),
    copies AS (
        SELECT fetch_date, doc_id, url, text, sum(was) AS had, sum(1 - was) AS has
        FROM (SELECT *, 1 AS was FROM earlier UNION ALL SELECT *, 0 FROM later) GROUP BY ALL)
    SELECT fetch_date,
           CASE WHEN sum(had) = 0 THEN 'added' WHEN sum(has) = 0 THEN 'removed'
                WHEN bool_and(had = has) THEN 'kept' ELSE 'rewritten' END AS action,
           sum(has)::BIGINT AS documents, sum(has * length(text))::BIGINT AS total_length,
           sum(has)::BIGINT AS intact_rows
    FROM copies GROUP BY fetch_date""")
