"""Shared CTEs and SQL helpers for the DuckDB reference queries.

``checked_<feed>`` is the feed plus every column that the job derives. Timestamps are
timezone-naive and in UTC, so no query depends on the session time zone.
"""

# Regex components of an RFC 2396 URI with a host. Non-ASCII letters are allowed outside the host.
_ESCAPED_OR_NON_ASCII = r"%[0-9A-Fa-f]{2}|[^\x00-\x{A0}\p{Z}]"
_USERINFO = rf"(?:[\w!~*''().;:&=+$,-]|{_ESCAPED_OR_NON_ASCII})*@"
_PATH = rf"/(?:[\w!~*''().;:&=+$,@/-]|{_ESCAPED_OR_NON_ASCII})*"
_QUERY_OR_FRAGMENT = rf"(?:[\w!~*''().;:&=+$,@/?\[\]-]|{_ESCAPED_OR_NON_ASCII})*"
_LABEL_REST = r"(?:[A-Za-z0-9-]*[A-Za-z0-9])?"
_LABEL = rf"[A-Za-z0-9]{_LABEL_REST}"
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HOST = (
    rf"(?:{_OCTET}\.){{3}}{_OCTET}|(?:{_LABEL}\.)+[A-Za-z]{_LABEL_REST}\.?|{_LABEL}\.?"
    r"|\[[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\]"
)
_URI = (
    rf"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:{_USERINFO})?({_HOST})(?::\d*)?"
    rf"(?:{_PATH})?(?:\?{_QUERY_OR_FRAGMENT})?(?:#{_QUERY_OR_FRAGMENT})?$"
)
_ISO_TIME = (
    r"^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d*))?"
    r"(?:Z|([+-]\d\d:\d\d))?)?)?)?)?)?\s*$"
)


def blank(expr: str) -> str:
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def normalize_whitespace_sql(expr: str) -> str:
    return rf"trim(regexp_replace({expr}, '[\x09-\x0D ]+', ' ', 'g'), ' ')"


def strip_tags_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '<[^>]+>', ' ', 'g')"


def extract_domain_sql(url: str) -> str:
    full_url = (
        f"CASE WHEN contains({url}, '://') THEN {url} ELSE 'http://' || {url} END"
    )
    host = f"nullif(regexp_extract({full_url}, '{_URI}', 1), '')"
    return f"lower(trim(coalesce({host}, regexp_extract({url}, '^(?:https?://)?([^/]+)', 1)), ' '))"


def _parse_fetch_time_sql(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (t, hour, zone_minutes),
           CASE WHEN t.y <> '' AND hour < 24 AND t.s <> '60' AND abs(zone_minutes) <= 1080 THEN
               try(make_timestamp(
                   t.y::INT, coalesce(try_cast(t.mo AS INT), 1), coalesce(try_cast(t.d AS INT), 1),
                   hour, coalesce(try_cast(t.mi AS INT), 0), coalesce(try_cast(t.s AS INT), 0)))
               + to_microseconds(rpad(t.f, 6, '0')::BIGINT) - to_minutes(zone_minutes)
           END AS fetched_at
    FROM (
        SELECT *, coalesce(try_cast(t.h AS INT), 0) AS hour,
               CASE WHEN t.z <> '' THEN
                   (t.z[1] || '1')::INT * (t.z[2:3]::INT * 60 + t.z[5:6]::INT) ELSE 0
               END AS zone_minutes
        FROM (
            SELECT *, regexp_extract(fetch_timestamp, '{_ISO_TIME}',
                                     ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS t
            FROM {source}))"""


def _validate_fetches_sql(timestamped_query: str) -> str:
    return f"""
    SELECT *, is_ok AND len(validation_errors) = 0 AS is_valid
    FROM (
        SELECT *, fetched_at::DATE AS fetch_date,
               coalesce(http_status = 200, false) AS is_ok,
               {extract_domain_sql("url")} AS domain,
               length(text)::INT AS content_length, sha256(text) AS content_hash,
               NULL::VARCHAR AS language_guess,
               list_filter([
                   CASE WHEN {blank("doc_id")} THEN 'doc_id_missing' END,
                   CASE WHEN {blank("url")} THEN 'url_missing' END,
                   CASE WHEN content_source = 'none' THEN 'raw_content_missing' END,
                   CASE WHEN text = '' THEN 'content_length_non_positive' END,
                   CASE WHEN {blank("text")} THEN 'text_empty' END
               ], lambda code: code IS NOT NULL) AS validation_errors
        FROM (
            SELECT *, nullif(regexp_extract(full_url, '{_URI}', 1), '') AS host,
                   {normalize_whitespace_sql("content")} AS text
            FROM (
                SELECT *,
                       CASE WHEN contains(url, '://') THEN url ELSE 'http://' || url
                       END AS full_url,
                       CASE WHEN NOT {blank("raw_html")} THEN 'html'
                            WHEN NOT {blank("raw_text")} THEN 'text' ELSE 'none'
                       END AS content_source,
                       CASE WHEN NOT {blank("raw_html")} THEN {strip_tags_sql("raw_html")}
                            WHEN NOT {blank("raw_text")} THEN raw_text
                       END AS content
                FROM ({timestamped_query}))))"""


def _parse_integer_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)"


_TEXT_FEED = f"""
    SELECT doc_id::VARCHAR AS doc_id, url, {_parse_integer_sql("http_status")} AS http_status,
           NULL::VARCHAR AS raw_html, raw_text,
           try(make_timestamp(fetch_timestamp * 1000000)) AS fetched_at
    FROM text_fetches"""

_PARSED_LINES = rf"""
    SELECT file_name, is_blank, NOT is_blank AND record IS NULL AS is_broken,
           record ->> 'doc_id' AS doc_id, record ->> 'url' AS url,
           record ->> 'fetch_timestamp' AS fetch_timestamp,
           {_parse_integer_sql("record ->> 'http_status'")} AS http_status,
           record ->> 'content_type' AS content_type,
           record ->> 'raw_html' AS raw_html, record ->> 'raw_text' AS raw_text, record
    FROM (
        SELECT file_name, regexp_matches(line, '^[ \t\r\n]*$') AS is_blank,
               CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line
               END AS record
        FROM fetch_lines)"""

_RELATIONS = {
    "checked_fetches": _validate_fetches_sql(_parse_fetch_time_sql("fetches")),
    "checked_refetches": _validate_fetches_sql(
        _parse_fetch_time_sql("(SELECT *, NULL::VARCHAR AS raw_text FROM refetches)")
    ),
    "checked_text_fetches": _validate_fetches_sql(_TEXT_FEED),
    "checked_lines": _validate_fetches_sql(_parse_fetch_time_sql(f"({_PARSED_LINES})")),
    "timed_head_checks": _parse_fetch_time_sql("head_checks"),
}

STANDARD_COLUMNS = (
    "doc_id, url, fetch_timestamp, http_status, content_type, raw_html, raw_text"
)
DOCUMENT_COLUMNS = """doc_id, url, domain, fetch_date, text, content_length, content_hash,
    language_guess, is_valid, validation_errors"""
DERIVED_COLUMNS = """domain, text, fetch_date, content_length, content_hash, language_guess,
    validation_errors, is_valid"""


def build_statement(query: str) -> str:
    """Build a complete SQL statement by prepending the shared CTEs that ``query`` references."""
    ctes = ",\n".join(
        f"{name} AS ({sql})" for name, sql in _RELATIONS.items() if name in query
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"
