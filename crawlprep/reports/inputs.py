"""Input profiling before a run: schema checks, column statistics and delivery lag."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from crawlprep.functions.text import (
    content_source,
    extract_text,
    is_blank,
    media_type,
    yields_text,
)
from crawlprep.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from crawlprep.operators.columns import (
    prepare_input,
    fetch_time,
    has_content,
    find_missing_columns,
    select_standard_columns,
)
from crawlprep.operators.enrich import filter_successful
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.schema import (
    CONTENT_COLUMNS,
    STANDARD_COLUMNS,
    conform_to_schema,
    create_literal_df,
    create_local_df,
    build_schema,
)
from crawlprep.sources.inference import NO_PARSER_LIMITS, infer_fields

_VERDICT_SCHEMA = build_schema(
    source=StringType(),
    verdict=StringType(),
    missing_columns=ArrayType(StringType()),
    filled_column=StringType(),
    html_rows=LongType(),
    text_rows=LongType(),
)
_FIELDS_SCHEMA = build_schema(
    path=StringType(),
    data_type=StringType(),
    json_kinds=StringType(),
    occurrences=LongType(),
)
_DIGEST_BYTES = 32


def check_inputs(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Check each named input for required columns and count content rows in the accepted ones."""
    return reduce(
        DataFrame.union, (_check_input(name, df) for name, df in inputs.items())
    )


def _check_input(name: str, df: DataFrame) -> DataFrame:
    missing = find_missing_columns(df.columns)
    if missing or not has_content(df.columns):
        verdict = "missing_columns" if missing else "no_content"
        rejection = {"source": name, "verdict": verdict, "missing_columns": missing}
        return create_literal_df(df.sparkSession, _VERDICT_SCHEMA, [rejection])
    filled_column = next(iter(find_missing_columns(df.columns, CONTENT_COLUMNS)), None)
    summary = prepare_input(df).agg(
        F.lit(name).alias("source"),
        F.lit("accepted").alias("verdict"),
        F.array().alias("missing_columns"),
        F.lit(filled_column).alias("filled_column"),
        F.count("raw_html").alias("html_rows"),
        F.count("raw_text").alias("text_rows"),
    )
    return conform_to_schema(summary, _VERDICT_SCHEMA)


def column_profile(fetches: DataFrame) -> DataFrame:
    """Profile nulls, blanks, distinct values and sizes of the seven standard columns in one scan.

    Long values are compared by their SHA-256 digest to avoid shuffling whole pages.
    """
    string_df = select_standard_columns(fetches).select(
        [F.col(name).cast("string") for name in STANDARD_COLUMNS]
    )
    # An uncounted row of nulls keeps every column in the report when the input is empty.
    placeholder_df = create_literal_df(fetches.sparkSession, string_df.schema, [{}])
    unpivoted_df = (
        string_df.withColumn("counted", F.lit(True))
        .union(placeholder_df.withColumn("counted", F.lit(False)))
        .unpivot("counted", list(STANDARD_COLUMNS), "column_name", "value")
    )
    value = F.col("value")
    size = F.octet_length("value")
    distinct_key = F.when(size < _DIGEST_BYTES, value.cast("binary")).otherwise(
        F.unhex(F.sha2(value, 256))
    )
    return unpivoted_df.groupBy("column_name").agg(
        F.count_if(F.col("counted") & value.isNull()).alias("null_rows"),
        F.count_if(value.isNotNull() & is_blank(value)).alias("blank_rows"),
        F.count_distinct(distinct_key).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.zeroifnull(F.sum(size)).alias("total_bytes"),
    )


def field_types(lines: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type in ``line``, with its ``file_name`` range and counts.

    The job reads the standard keys regardless of type and ignores all others, so use this report
    to detect schema drift such as a renamed key or changed type. Malformed lines yield no keys.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    record = F.from_json(
        "line", "map<string, variant>", {**strict_options, **NO_PARSER_LIMITS}
    )
    variant_type = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        F.when(F.coalesce(variant_type == "VOID", F.lit(True)), "null")
        .when(
            variant_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"),
            F.lower(variant_type),
        )
        .otherwise("number")
    )
    return (
        lines.select("file_name", F.explode(record).alias("field", "value"))
        .groupBy("field", json_type.alias("json_type"), "file_name")
        .count()
        .groupBy(
            "field",
            "json_type",
            F.col("field").isin(*STANDARD_COLUMNS).alias("is_standard"),
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the ``data_type`` of each ``path`` in the JSON objects of ``line``, across all lines.

    ``json_kinds`` lists the non-null JSON types seen, which explains why a field became a string.
    ``occurrences`` counts the lines containing a top-level key, and is null for nested fields.
    """
    root = infer_fields(lines, STANDARD_COLUMNS)
    top_level_ids = {id(member) for member in root.members.values()}
    records = [
        {
            "path": path,
            "data_type": field.data_type().simpleString(),
            "json_kinds": ",".join(sorted(field.kinds)),
            "occurrences": field.occurrences if id(field) in top_level_ids else None,
        }
        for path, field in root.descendants()
    ]
    return create_local_df(lines.sparkSession, _FIELDS_SCHEMA, records)


def content_sources(fetches: DataFrame) -> DataFrame:
    """Per media type and content column: how much survives cleaning, and lost fallback text.

    A row is lost if its HTML gave no text although its plain text would have.
    """
    source = F.col("content_source")
    raw = F.when(source == "html", F.col("raw_html")).when(
        source == "text", F.col("raw_text")
    )
    text_lengths = filter_successful(prepare_input(fetches)).withColumns(
        {"content_source": content_source(), "text_chars": F.length(extract_text())}
    )
    has_fallback = yields_text(F.lit(None).cast("string"), "raw_text")
    is_lost = (source == "html") & (F.col("text_chars") == 0) & has_fallback
    return text_lengths.groupBy(media_type().alias("media_type"), "content_source").agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(F.length(raw))).alias("raw_chars"),
        F.zeroifnull(F.sum("text_chars")).alias("text_chars"),
        F.try_divide(F.sum("text_chars"), F.sum(F.length(raw))).alias("kept_share"),
        F.count_if(is_lost).alias("lost_rows"),
    )


def delivery_lags(fetches: DataFrame) -> DataFrame:
    """Report delivery lag in seconds and the number of distinct fetch dates per delivery date.

    The percentiles are exact. They come from cumulative counts over the lag histogram, which are
    computed without shuffling all of a day's lags to a single task.
    """
    fetched_at = fetch_time(fetches)
    lags = fetches.select(
        utc_date("delivered_at").alias("delivery_date"),
        utc_date(fetched_at).alias("fetch_date"),
        seconds_between(fetched_at, "delivered_at").alias("lag"),
    )
    lag = F.col("lag")
    counts = lags.groupBy("delivery_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(lag.isNull()).alias("unknown_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(lag > SECONDS_PER_DAY).alias("late_rows"),
        F.count_distinct("fetch_date").alias("dates_touched"),
    )

    histogram = lags.groupBy("delivery_date", "lag").agg(F.count(lag).alias("count"))
    running_totals = scan_groups(
        histogram.filter(F.col("count") > 0),
        ["delivery_date"],
        ["lag"],
        earlier={"below": total("count")},
        later={"above": total("count")},
    )
    cumulative_count = F.col("below") + F.col("count")
    total_count = cumulative_count + F.col("above")
    percentiles = running_totals.groupBy(F.col("delivery_date").alias("day")).agg(
        F.min(F.when(100 * cumulative_count >= 50 * total_count, lag)).alias(
            "median_lag"
        ),
        F.min(F.when(100 * cumulative_count >= 95 * total_count, lag)).alias("p95_lag"),
    )
    return counts.join(
        percentiles, F.col("delivery_date") == F.col("day"), "left"
    ).drop("day")
