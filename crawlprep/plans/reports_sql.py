"""DuckDB reference queries for the exact (non-approximate) reports in :mod:`crawlprep.plans.reports`."""

from crawlprep.plans.shared_sql import (
    STANDARD_COLUMNS,
    blank,
    build_statement,
    normalize_whitespace_sql,
)

_VALID_IN_BOTH_CRAWLS = """
    SELECT doc_id, url, fetched_at, content_hash FROM checked_fetches WHERE is_valid
    UNION ALL
    SELECT doc_id, url, fetched_at, content_hash FROM checked_refetches WHERE is_valid"""

INPUT_VERDICTS = """
    SELECT 'fetches' AS source, 'accepted' AS verdict, []::VARCHAR[] AS missing_columns,
           NULL::VARCHAR AS filled_column,
           count(raw_html) AS html_rows, count(raw_text) AS text_rows
    FROM fetches
    UNION ALL SELECT 'refetches', 'accepted', [], 'raw_text', count(raw_html), 0 FROM refetches
    UNION ALL SELECT 'text_fetches', 'accepted', [], 'raw_html', 0, count(raw_text)
              FROM text_fetches
    UNION ALL SELECT 'head_checks', 'no_content', [], NULL, NULL, NULL
    UNION ALL SELECT 'pages', 'missing_columns',
                     ['doc_id', 'fetch_timestamp', 'http_status', 'content_type'], NULL, NULL, NULL
    UNION ALL SELECT 'documents', 'missing_columns',
                     ['url', 'fetch_timestamp', 'http_status', 'content_type'], NULL, NULL, NULL"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS null_rows,
           count(*) FILTER (trim(v, ' ') = '') AS blank_rows, count(DISTINCT v) AS distinct_values,
           max(length(v))::INT AS max_length, coalesce(sum(strlen(v)), 0)::BIGINT AS total_bytes
    FROM (SELECT {name}::VARCHAR AS v FROM fetches)"""
    for name in STANDARD_COLUMNS.split(", ")
)

JSONL_FIELD_TYPES = r"""
    SELECT key AS field,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                     WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(type)
           END AS json_type,
           key IN ('doc_id', 'url', 'fetch_timestamp', 'http_status', 'content_type', 'raw_html',
                   'raw_text') AS is_standard,
           count(*) AS line_count, count(DISTINCT file_name) AS file_count,
           min(file_name) AS first_file, max(file_name) AS last_file
    FROM (SELECT file_name,
                 CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line
                 END AS record
          FROM fetch_lines), json_each(record)
    GROUP BY ALL"""

CONTENT_SOURCES = build_statement(f"""
    SELECT nullif(lower(trim(split_part(content_type, ';', 1), ' ')), '') AS media_type,
           content_source, count(*) AS row_count,
           coalesce(sum(length(CASE content_source WHEN 'html' THEN raw_html
                                                   WHEN 'text' THEN raw_text END)), 0)::BIGINT
               AS raw_chars,
           coalesce(sum(content_length), 0)::BIGINT AS text_chars,
           text_chars / nullif(raw_chars, 0) AS kept_share,
           count(*) FILTER (content_source = 'html' AND text = '' AND {normalize_whitespace_sql("raw_text")} <> '')
               AS lost_rows
    FROM checked_fetches WHERE is_ok GROUP BY media_type, content_source""")

DELIVERY_LAGS = build_statement("""
    SELECT delivery_date, count(*) AS row_count, count(*) - count(lag) AS unknown_rows,
           count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 86400) AS late_rows,
           count(DISTINCT fetch_date) AS dates_touched,
           (list(lag ORDER BY lag) FILTER (lag IS NOT NULL))[(count(lag) + 1) // 2] AS median_lag,
           (list(lag ORDER BY lag) FILTER (lag IS NOT NULL))[(95 * count(lag) + 99) // 100]
               AS p95_lag
    FROM (
        SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, fetch_date,
               floor((epoch_us(delivered_at) - epoch_us(fetched_at)) / 1e6)::BIGINT AS lag
        FROM checked_fetches)
    GROUP BY delivery_date""")

DAILY_FUNNEL = build_statement("""
    SELECT *, valid_rows / nullif(sum(valid_rows) OVER (), 0) AS table_share
    FROM (
        SELECT fetch_date, count(*) AS input_rows, count(*) FILTER (NOT is_ok) AS dropped_rows,
               count(*) FILTER (is_ok AND NOT is_valid) AS invalid_rows,
               count(*) FILTER (is_valid) AS valid_rows,
               coalesce(sum(content_length) FILTER (is_valid), 0)::BIGINT AS total_length
        FROM checked_fetches GROUP BY fetch_date)""")

ERRORS_PER_DATE = build_statement("""
    SELECT fetch_date, error_code, count(*) AS failed_rows, count(*) / max(ok_rows) AS failed_share
    FROM (
        SELECT fetch_date, ok_rows, unnest(validation_errors) AS error_code
        FROM (SELECT *, count(*) OVER (PARTITION BY fetch_date) AS ok_rows
              FROM checked_fetches WHERE is_ok))
    GROUP BY fetch_date, error_code""")

STATUS_ROLLUP = """
    SELECT category, status_class, count(*) AS row_count, count(DISTINCT url) AS distinct_urls,
           count(*) / nullif((SELECT count(*) FROM fetches), 0) AS share
    FROM (
        SELECT url, coalesce(category, 'unknown') AS category,
               CASE WHEN http_status IS NULL THEN 'no_answer'
                    WHEN http_status = 200 THEN 'ok'
                    WHEN http_status BETWEEN 300 AND 399 THEN 'redirect'
                    WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
                    WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
                    ELSE 'other' END AS status_class
        FROM fetches LEFT JOIN sites USING (site_id))
    GROUP BY CUBE (category, status_class)"""

INVALID_RATE_ALERTS = build_statement("""
    WITH days AS (
        SELECT site_id, fetch_date, count(*) AS ok_rows,
               count(*) FILTER (NOT is_valid) AS invalid_rows
        FROM checked_fetches WHERE is_ok AND site_id IS NOT NULL AND fetch_date IS NOT NULL
        GROUP BY site_id, fetch_date)
    SELECT *, ok_rows >= 5 AND prior_ok_rows >= 5
              AND 4 * invalid_rows * prior_ok_rows
                  > ok_rows * (4 * prior_invalid_rows + prior_ok_rows) AS alert
    FROM (
        SELECT d.site_id, d.fetch_date, d.ok_rows, d.invalid_rows,
               coalesce(sum(p.ok_rows), 0)::BIGINT AS prior_ok_rows,
               coalesce(sum(p.invalid_rows), 0)::BIGINT AS prior_invalid_rows
        FROM days AS d LEFT JOIN days AS p
          ON p.site_id = d.site_id AND p.fetch_date BETWEEN d.fetch_date - 7 AND d.fetch_date - 1
        GROUP BY ALL)""")

SHARED_IDS = build_statement("""
    SELECT doc_id, count(*) AS row_count, count(DISTINCT url) AS url_count,
           count(DISTINCT text) AS text_count,
           CASE WHEN url_count > 1 THEN 'url_conflict'
                WHEN text_count > 1 THEN 'content_changed' ELSE 'repeat' END AS kind
    FROM checked_fetches WHERE is_valid GROUP BY doc_id HAVING count(*) > 1""")

LENGTH_DISTRIBUTION = build_statement("""
    SELECT *, sum(documents) OVER (PARTITION BY content_source ORDER BY bucket_start)
              / sum(documents) OVER (PARTITION BY content_source) AS cumulative_share
    FROM (
        SELECT content_source, 1::BIGINT << floor(log2(content_length))::INT AS bucket_start,
               count(*) AS documents, sum(content_length)::BIGINT AS total_length
        FROM checked_fetches WHERE is_valid GROUP BY ALL)""")

DOMAIN_SCORECARD = build_statement("""
    SELECT domain, count(*) AS input_rows, count(*) FILTER (is_ok) AS ok_rows,
           count(*) FILTER (is_valid) AS valid_rows, valid_rows / input_rows AS valid_share,
           count(DISTINCT url) FILTER (is_valid) AS distinct_urls,
           avg(content_length) FILTER (is_valid) AS mean_length,
           max(fetch_date) FILTER (is_valid) AS last_date
    FROM checked_fetches GROUP BY domain""")

URL_DEFECTS = build_statement(rf"""
    SELECT CASE WHEN regexp_matches(url, '[\x00-\x20]') THEN 'white_space'
                WHEN url LIKE '//%' THEN 'no_scheme_before_slashes'
                WHEN regexp_matches(url, '["<>\\^`{{|}}]') THEN 'forbidden_character'
                WHEN contains(regexp_replace(url, '%[[:xdigit:]]{{2}}', '', 'g'), '%')
                    THEN 'bad_escape'
                WHEN contains(authority, '_') THEN 'underscore_in_host'
                WHEN strlen(authority) > length(authority) THEN 'non_ascii_host'
                ELSE 'other' END AS defect,
           count(*) AS fetches, count(*) FILTER (is_valid) AS documents,
           count(*) FILTER (is_valid AND regexp_matches(domain, '^$|[\x09-\x0D :@]'))
               AS junk_domains,
           min(url) AS example_url
    FROM (SELECT *, regexp_extract(url, '^(?:[A-Za-z]+://)?([^/?#]*)', 1) AS authority
          FROM checked_fetches WHERE NOT {blank("url")} AND host IS NULL)
    GROUP BY defect""")

TOP_DOMAINS = build_statement("""
    SELECT fetch_date,
           (row_number() OVER (PARTITION BY fetch_date ORDER BY documents DESC, domain))::INT
               AS place,
           domain, documents, documents / sum(documents) OVER (PARTITION BY fetch_date) AS share
    FROM (SELECT fetch_date, domain, count(*) AS documents
          FROM checked_fetches WHERE is_valid GROUP BY ALL)
    QUALIFY place <= 10""")

DOMAIN_OUTAGES = build_statement("""
    WITH instants AS (
        SELECT domain, fetched_at, count(*) AS fetch_rows,
               bool_and(http_status IS NULL OR http_status BETWEEN 500 AND 599) AS down
        FROM checked_fetches WHERE fetched_at IS NOT NULL AND domain <> '' GROUP BY ALL),
    streaks AS (
        SELECT *, count(*) FILTER (NOT down) OVER in_order AS streak,
               lead(fetched_at) OVER in_order AS next_at
        FROM instants WINDOW in_order AS (PARTITION BY domain ORDER BY fetched_at))
    SELECT domain, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
           sum(fetch_rows)::BIGINT AS failed_rows, last(next_at ORDER BY fetched_at) AS recovered_at
    FROM streaks WHERE down GROUP BY domain, streak HAVING count(*) >= 3""")

SITE_FRESHNESS = build_statement("""
    SELECT site_id, sites.host, count(url) AS url_count,
           CASE WHEN revisit_days IS NOT NULL THEN
               count(*) FILTER (latest + to_days(revisit_days) < TIMESTAMP '2025-03-29')
           END AS stale_urls,
           max(latest) AS last_valid_at
    FROM sites LEFT JOIN (
        SELECT site_id, url, max(fetched_at) AS latest FROM checked_fetches
        WHERE is_valid AND fetched_at < TIMESTAMP '2025-03-29' GROUP BY ALL) USING (site_id)
    GROUP BY site_id, sites.host, revisit_days""")

CONTENT_VERSIONS = build_statement(f"""
    WITH changes AS (
        SELECT *, content_hash IS DISTINCT FROM lag(content_hash) OVER (
            PARTITION BY url ORDER BY fetched_at, content_hash) AS changed
        FROM ({_VALID_IN_BOTH_CRAWLS}) WHERE fetched_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (
            PARTITION BY url ORDER BY fetched_at, content_hash) AS version
        FROM changes)
    SELECT url, version::INT AS version, content_hash, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY url, version, content_hash""")

CRAWL_DIFFERENCES = build_statement("""
    WITH earlier AS (
        SELECT url, first(content_hash ORDER BY fetched_at DESC NULLS LAST, content_hash DESC)
                   AS old_hash
        FROM checked_fetches WHERE is_valid GROUP BY url),
    later AS (
        SELECT url, first(content_hash ORDER BY fetched_at DESC NULLS LAST, content_hash DESC)
                   AS new_hash
        FROM checked_refetches WHERE is_valid GROUP BY url)
    SELECT url, old_hash, new_hash,
           CASE WHEN old_hash IS NULL THEN 'added'
                WHEN old_hash = new_hash THEN 'unchanged'
                WHEN new_hash IS NOT NULL THEN 'changed'
                WHEN url IN (SELECT url FROM refetches) THEN 'failed'
                ELSE 'not_revisited' END AS outcome
    FROM earlier FULL JOIN later USING (url)""")

FAILURE_RECOVERIES = build_statement(f"""
    SELECT f.url, f.fetched_at AS failed_at, min(v.fetched_at) AS recovered_at,
           (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS wait_seconds
    FROM checked_fetches AS f
    LEFT JOIN ({_VALID_IN_BOTH_CRAWLS}) AS v ON v.url = f.url AND v.fetched_at > f.fetched_at
    WHERE NOT {blank("f.url")} AND f.fetched_at IS NOT NULL
      AND (http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599)
    GROUP BY f.url, f.fetched_at""")

FINAL_REDIRECT_TARGETS = build_statement(f"""
    WITH RECURSIVE kept AS (
        SELECT url, http_status, redirect_to FROM checked_fetches WHERE NOT {blank("url")}
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST,
            http_status DESC NULLS LAST, redirect_to DESC NULLS LAST) = 1),
    links AS (
        SELECT url, redirect_to FROM kept
        WHERE http_status IN (301, 302, 303, 307, 308) AND NOT {blank("redirect_to")}),
    ending AS (
        SELECT url, redirect_to AS final_url, 1 AS hops FROM links
        WHERE redirect_to NOT IN (SELECT url FROM links)
        UNION ALL
        SELECT links.url, final_url, hops + 1 FROM links JOIN ending ON redirect_to = ending.url)
    SELECT links.url,
           CASE WHEN final_url IS NULL THEN 'loop'
                WHEN kept.url IS NULL THEN 'unfetched' ELSE 'fetched' END AS outcome,
           final_url, hops, kept.http_status AS final_status
    FROM links LEFT JOIN ending USING (url) LEFT JOIN kept ON kept.url = final_url""")

IDENTITY_GROUPS = build_statement(
    f"""
    WITH RECURSIVE pairs AS (SELECT DISTINCT doc_id, url FROM ({_VALID_IN_BOTH_CRAWLS})),
    links AS (
        SELECT DISTINCT a.doc_id AS one, b.doc_id AS other FROM pairs a JOIN pairs b USING (url)),
    reach AS (
        SELECT one, other FROM links
        UNION
        SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one),
    labels AS (SELECT one AS doc_id, min(other) AS group_id FROM reach GROUP BY one),
    sizes AS (
        SELECT group_id, count(DISTINCT doc_id) AS id_count, count(DISTINCT url) AS url_count
        FROM labels JOIN pairs USING (doc_id) GROUP BY group_id)
    SELECT doc_id, group_id, id_count, url_count FROM labels JOIN sizes USING (group_id)"""
)

LAYOUT_PER_ROOT = """
    SELECT root, count(*) FILTER (NOT is_dir AND name LIKE 'part-%') AS part_files,
           count(*) FILTER (is_dir AND contains(name, '=')) AS partition_dirs,
           coalesce(sum(size_bytes) FILTER (NOT is_dir), 0)::BIGINT AS size_bytes
    FROM (SELECT DISTINCT rtrim(output_path, '/') AS root FROM run_log)
    LEFT JOIN (SELECT DISTINCT *, split_part(path, '/', -1) AS name FROM output_files)
      ON starts_with(path, root || '/')
    GROUP BY root"""

OUTPUT_HEALTH = """
    WITH last_runs AS (
        SELECT rtrim(output_path, '/') AS root, run_id AS last_run_id,
               output_files_count AS recorded_files, output_size_bytes AS recorded_bytes
        FROM run_log
        QUALIFY row_number() OVER (PARTITION BY root ORDER BY timestamp_utc DESC, run_id DESC) = 1),
    stored AS (
        SELECT DISTINCT *, contains(path, '/_temporary/') AS is_leftover,
               NOT is_leftover AND split_part(path, '/', -1) LIKE 'part-%' AS is_data
        FROM output_files WHERE NOT is_dir)
    SELECT last_runs.*, count(*) FILTER (is_data) AS data_files,
           coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
           coalesce(sum(size_bytes) FILTER (is_leftover), 0)::BIGINT AS leftover_bytes,
           CASE WHEN count(path) = 0 THEN 'missing'
                WHEN NOT bool_or(path = root || '/_SUCCESS') THEN 'unfinished'
                WHEN data_files = recorded_files AND data_bytes = recorded_bytes THEN 'as_written'
                ELSE 'changed' END AS status
    FROM last_runs LEFT JOIN stored ON starts_with(path, root || '/')
    GROUP BY root, last_run_id, recorded_files, recorded_bytes"""

SNAPSHOT_HEALTH = OUTPUT_HEALTH.replace("FROM output_files", "FROM output_snapshot")

LEFTOVERS = """
    WITH split AS (
        SELECT DISTINCT *, string_split(path, '/') AS names,
               if(is_dir, names, names[:-2]) AS folders,
               list_position([n = '_temporary' OR n LIKE '.spark-staging-%' FOR n IN folders], true)
                   AS scratch_depth,
               list_position([starts_with(n, 'fetch_date=') FOR n IN folders], true) AS date_depth
        FROM output_files),
    placed AS (
        SELECT *, array_to_string(names[:scratch_depth], '/') AS scratch,
               CASE WHEN date_depth < coalesce(scratch_depth, date_depth + 1)
                    THEN array_to_string(names[:date_depth], '/') END AS day,
               NOT is_dir AND size_bytes = 0 AND starts_with(names[-1], 'part-') AS is_empty
        FROM split),
    judged AS (
        SELECT *, CASE WHEN day IS NOT NULL AND 0 = count(*) FILTER (
                               NOT is_dir AND NOT is_empty AND scratch IS NULL
                               AND names[-1] <> '_SUCCESS') OVER (PARTITION BY day)
                       THEN 'empty_date'
                       WHEN scratch IS NOT NULL THEN 'scratch_folder'
                       WHEN is_empty THEN 'empty_file' END AS kind
        FROM placed)
    SELECT CASE kind WHEN 'empty_date' THEN day WHEN 'scratch_folder' THEN scratch ELSE path END
               AS path,
           kind, count(*) FILTER (NOT is_dir) AS files,
           sum(if(is_dir, 0, size_bytes))::BIGINT AS size_bytes,
           make_timestamp(epoch_us(max(modified_at))) AS modified_at
    FROM judged WHERE kind IS NOT NULL GROUP BY 1, 2"""

SMALL_FILES = """
    SELECT *, data_files > target_files AS needs_compaction
    FROM (
        SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS data_files,
               sum(size_bytes)::BIGINT AS size_bytes,
               count(*) FILTER (size_bytes < 16777216) AS small_files,
               greatest((sum(size_bytes) + 134217727) // 134217728, 1)::BIGINT AS target_files
        FROM (SELECT DISTINCT * FROM output_files)
        WHERE NOT is_dir AND split_part(path, '/', -1) LIKE 'part-%' GROUP BY folder)"""

TUNING_IMPROVEMENTS = """
    WITH latest AS (
        SELECT * FROM run_log QUALIFY row_number() OVER (
            PARTITION BY input_path, mode ORDER BY timestamp_utc DESC, run_id DESC) = 1)
    SELECT input_path, b.run_id AS baseline_run_id, t.run_id AS tuned_run_id,
           (b.runtime_seconds - t.runtime_seconds) / nullif(b.runtime_seconds, 0) * 100
               AS improvement_pct,
           b.output_files_count - t.output_files_count AS files_saved,
           b.output_rows = t.output_rows AND b.invalid_rows = t.invalid_rows AS same_counts
    FROM latest AS b JOIN latest AS t USING (input_path)
    WHERE b.mode = 'baseline' AND t.mode = 'tuned'"""

RUN_REGRESSIONS = """
    SELECT *, coalesce(cost > 2 * usual_cost, false) AS slow
    FROM (
        SELECT run_id, cost,
               CASE WHEN count(*) OVER recent >= 3 THEN median(cost) OVER recent END AS usual_cost
        FROM (SELECT DISTINCT *, runtime_seconds * 1e6 / input_rows AS cost
              FROM run_log WHERE input_rows > 0)
        WINDOW recent AS (PARTITION BY mode, rtrim(output_path, '/') ORDER BY timestamp_utc, run_id
                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))"""
