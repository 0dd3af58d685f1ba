"""Entry points that run individual steps of the main job on a full crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from crawlprep.functions import text, times, urls
from crawlprep.jobs.curate import publish
from crawlprep.operators import columns, enrich, validate
from crawlprep.operators.screening import count_columns, screen
from crawlprep.schema import create_literal_df, build_schema
from crawlprep.sources.fetches import read_fetches, read_table, table_path
from crawlprep.storage.dated import DatedTable, cluster_by_date
from crawlprep.storage.workspace import Workspace

_INVARIANTS_SCHEMA = build_schema(
    rule_set=StringType(), passes=BooleanType(), violations=StringType()
)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetches")


def _select_per_fetch(
    spark: SparkSession, data_dir: str, **named_exprs: Column
) -> DataFrame:
    aliased_cols = [expr.alias(name) for name, expr in named_exprs.items()]
    return _read_fetches(spark, data_dir).select("doc_id", "url", *aliased_cols)


def _select_enriched(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return enrich.enrich(_read_fetches(spark, data_dir)).select("doc_id", "url", *cols)


def _select_validated(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return enrich.enrich_and_validate(_read_fetches(spark, data_dir)).select(
        "doc_id", "url", *cols
    )


def _get_rule_violations(
    spark: SparkSession, data_dir: str, error_code: str
) -> DataFrame:
    condition = dict(validate.standard_rules_on_raw())[error_code]
    violations_df = enrich.filter_successful(_read_fetches(spark, data_dir)).filter(
        condition
    )
    return violations_df.select(
        "doc_id", "url", "fetch_timestamp", F.lit(error_code).alias("error_code")
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main crawl with the job's reader, which infers the format from the file name."""
    return read_fetches(spark, table_path(data_dir, "fetches"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and return ``head_checks``, which has all five required columns."""
    head_checks_df = read_table(spark, data_dir, "head_checks")
    columns.require_columns(head_checks_df.columns)
    return head_checks_df


def require_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and return the text feed, which passes with one of the two content columns."""
    text_fetches_df = read_table(spark, data_dir, "text_fetches")
    columns.require_content(text_fetches_df.columns)
    return text_fetches_df


def fill_content_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing ``raw_text`` column to the HTML-only crawl, filled with nulls."""
    return columns.fill_content_columns(read_table(spark, data_dir, "refetches"))


def filter_http_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches with HTTP status 200."""
    successful_df = enrich.filter_successful(_read_fetches(spark, data_dir))
    return successful_df.select("doc_id", "url", "fetch_timestamp", "http_status")


def project_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven standard columns, the only ones read in tuned mode."""
    return columns.select_standard_columns(_read_fetches(spark, data_dir))


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null, empty or space-only values in the columns that the validation rules check."""
    column_names = ("doc_id", "url", "raw_html", "raw_text")
    return _select_per_fetch(
        spark,
        data_dir,
        **{f"{name}_blank": text.is_blank(name) for name in column_names},
    )


def default_url_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL as passed to the URL parser, with the default scheme added if missing."""
    return _select_per_fetch(spark, data_dir, full_url=urls.with_default_scheme())


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetch's domain and flag whether the malformed-URL fallback was used."""
    return _select_per_fetch(
        spark, data_dir, domain=urls.domain(), used_fallback=urls.is_missing_host()
    )


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the HTML tags in each page with spaces."""
    return _select_per_fetch(spark, data_dir, stripped=text.strip_tags("raw_html"))


def select_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source content for each document's text."""
    return _select_per_fetch(spark, data_dir, content=text.select_content())


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the whitespace in each fetch's plain text."""
    return _select_per_fetch(
        spark, data_dir, normalized=text.normalize_whitespace("raw_text")
    )


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetch's text along with its source, length and hash."""
    source_col = text.content_source().alias("content_source")
    return _select_enriched(
        spark, data_dir, source_col, "text", "content_length", "content_hash"
    )


def parse_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetch's timestamp and derive its UTC partition date."""
    fetches_df = _read_fetches(spark, data_dir)
    fetched_at = columns.fetch_time(fetches_df).alias("fetched_at")
    parsed_df = fetches_df.select("doc_id", "fetch_timestamp", fetched_at)
    return parsed_df.withColumn("fetch_date", times.utc_date("fetched_at"))


def fetch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ``fetch_date`` for the text feed, whose timestamps are epoch seconds."""
    text_fetches_df = read_table(spark, data_dir, "text_fetches")
    return enrich.enrich(text_fetches_df).select(
        "doc_id", "fetch_timestamp", "fetch_date"
    )


def content_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each fetch's text in code points."""
    return _select_enriched(spark, data_dir, "content_length")


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHA-256 hash of each fetch's text."""
    return _select_enriched(spark, data_dir, "content_hash")


def language_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``language_guess`` placeholder, which is null as there is no language detection."""
    return _select_enriched(spark, data_dir, "language_guess")


def rule_doc_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches with a missing ``doc_id``."""
    return _get_rule_violations(spark, data_dir, "doc_id_missing")


def rule_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches with a missing URL."""
    return _get_rule_violations(spark, data_dir, "url_missing")


def rule_raw_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches with neither HTML nor plain text."""
    return _get_rule_violations(spark, data_dir, "raw_content_missing")


def rule_content_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches whose content yields zero-length text."""
    return _get_rule_violations(spark, data_dir, "content_length_non_positive")


def rule_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches whose text is null or empty, regardless of the cause."""
    return _get_rule_violations(spark, data_dir, "text_empty")


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error codes for each successful fetch."""
    return _select_validated(spark, data_dir, "validation_errors")


def is_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``is_valid`` flag for each successful fetch."""
    return _select_validated(spark, data_dir, "is_valid")


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard rules and return each successful fetch's error codes and ``is_valid``."""
    return _select_validated(spark, data_dir, "validation_errors", "is_valid")


def validate_with_added_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard rules plus checks for malformed URLs and unparseable timestamps."""
    extra_rules = [validate.url_malformed(), validate.fetch_date_missing()]
    validated_df = enrich.enrich_and_validate(
        _read_fetches(spark, data_dir), extra_rules
    )
    return validated_df.select("doc_id", "url", "validation_errors", "is_valid")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fetches that will be published."""
    return enrich.get_valid_rows(_read_fetches(spark, data_dir)).select(
        "doc_id", "url", "fetch_timestamp"
    )


def filter_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that will be quarantined, with their validation errors."""
    invalid_df = enrich.invalid_rows(_read_fetches(spark, data_dir))
    return invalid_df.select("doc_id", "url", "fetch_timestamp", "validation_errors")


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the ten-column output schema without writing them."""
    return enrich.documents(_read_fetches(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's four row counts in a single scan, without extracting text."""
    return enrich.with_outcome(_read_fetches(spark, data_dir)).agg(*count_columns())


def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pre-write invariant check results for the standard and relaxed rule sets."""
    standard_rules = validate.standard_rules()
    rule_sets = {
        "standard": standard_rules,
        "any id": standard_rules[1:],
        "any content": standard_rules[:2],
    }
    report_rows = []
    for name, rules in rule_sets.items():
        with screen(_read_fetches(spark, data_dir), rules) as screening:
            violations = screening.counts().violations()
        report_rows.append(
            {
                "rule_set": name,
                "passes": not violations,
                "violations": "; ".join(violations),
            }
        )
    return create_literal_df(spark, _INVARIANTS_SCHEMA, report_rows)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents partitioned by date and read them back."""
    table = DatedTable(spark, Workspace(spark, "documents").root)
    table.replace_all(project_output(spark, data_dir))
    return table.read()


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier run's quarantine with tuned mode's invalid rows and read them back."""
    workspace = Workspace(spark, "quarantine")
    output_path = workspace.path("documents")
    quarantine_path = workspace.path("quarantine")
    for fetches_df in (_read_fetches(spark, data_dir), project_input(spark, data_dir)):
        publish(fetches_df, output_path, quarantine_path)
    workspace.remove(output_path)
    return spark.read.parquet(quarantine_path)


def repartition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents clustered by date, then count documents and data files per partition."""
    table = DatedTable(spark, Workspace(spark, "clustered").root)
    table.replace_all(cluster_by_date(project_output(spark, data_dir), 48))
    return (
        table.read(file=F.col("_metadata.file_path"))
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("file").alias("data_files"),
        )
    )
