"""DuckDB SQL queries giving the expected final results for :mod:`crawlprep.plans.streams`."""

from crawlprep.plans.shared_sql import STANDARD_COLUMNS, blank, build_statement

LINES_PER_FILE = build_statement("""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
           count(*) FILTER (is_broken) AS broken_lines,
           count(*) FILTER (NOT (is_blank OR is_broken OR is_ok)) AS dropped_rows,
           count(*) FILTER (is_ok AND NOT is_valid) AS invalid_rows,
           count(*) FILTER (is_valid) AS valid_rows
    FROM checked_lines GROUP BY file_name""")

DISTINCT_RECORDS = build_statement(f"""
    SELECT doc_id, url, fetch_timestamp, fetch_date, content_hash
    FROM (SELECT DISTINCT {STANDARD_COLUMNS}, fetch_date, content_hash
          FROM checked_fetches WHERE is_valid)""")

HOURLY_QUALITY = build_statement("""
    SELECT date_trunc('hour', fetched_at) AS hour_start,
           count(*) FILTER (NOT late AND is_valid) AS valid_rows,
           count(*) FILTER (NOT late AND is_ok AND NOT is_valid) AS invalid_rows,
           count(*) FILTER (NOT late AND NOT is_ok) AS dropped_rows,
           count(*) FILTER (late) AS late_rows
    FROM (SELECT *, (epoch_us(delivered_at) - epoch_us(fetched_at) > 86400000000) IS TRUE AS late
          FROM checked_fetches)
    GROUP BY hour_start""")

URL_STATES = build_statement(f"""
    SELECT url, count(*) AS attempts, last_fetched_at,
           max(http_status) FILTER (fetched_at = last_fetched_at) AS last_status, last_valid_at,
           max(content_hash) FILTER (is_valid AND fetched_at = last_valid_at) AS last_hash
    FROM (
        SELECT *, max(fetched_at) OVER (PARTITION BY url) AS last_fetched_at,
               max(CASE WHEN is_valid THEN fetched_at END) OVER (PARTITION BY url) AS last_valid_at
        FROM checked_fetches WHERE NOT {blank("url")} AND fetched_at IS NOT NULL)
    GROUP BY url, last_fetched_at, last_valid_at""")

SITE_VISITS = build_statement("""
    WITH gaps AS (
        SELECT site_id, fetched_at, is_valid,
               fetched_at > lag(fetched_at) OVER (PARTITION BY site_id ORDER BY fetched_at)
                            + INTERVAL 30 MINUTE AS opens
        FROM checked_fetches WHERE site_id IS NOT NULL AND fetched_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY fetched_at) AS visit
        FROM gaps)
    SELECT site_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
           count(*) AS attempts, count(*) FILTER (is_valid) AS valid_rows
    FROM numbered GROUP BY site_id, visit""")

GONE_ALERTS = build_statement("""
    SELECT c.url, c.fetched_at AS checked_at, max(f.fetched_at) AS last_valid_at
    FROM timed_head_checks AS c JOIN checked_fetches AS f
      ON f.url = c.url AND f.fetched_at < c.fetched_at
     AND f.fetched_at >= c.fetched_at - INTERVAL 336 HOUR
    WHERE f.is_valid AND c.http_status IN (404, 410)
    GROUP BY c.url, c.fetched_at""")
