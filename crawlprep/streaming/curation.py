"""Streaming curation jobs: fetch ingestion, raw JSONL ingestion and deduplicated publishing."""

from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from crawlprep.functions.text import fingerprint
from crawlprep.jobs.loads import load_delivery, load_validated
from crawlprep.operators.columns import prepare_input
from crawlprep.operators.enrich import get_valid_rows
from crawlprep.operators.joins import semi_join
from crawlprep.operators.screening import build_outcomes, screen
from crawlprep.operators.validate import Rule
from crawlprep.schema import (
    DOCUMENT_SCHEMA,
    STANDARD_COLUMNS,
    conform_to_schema,
    create_literal_df,
    build_schema,
)
from crawlprep.sources.jsonl import is_blank_line, parse_stream_lines, with_all_keys
from crawlprep.storage import files
from crawlprep.storage.appends import append_once
from crawlprep.storage.dated import DatedTable, cluster_by_date, collect_partition_keys
from crawlprep.storage.workspace import Workspace
from crawlprep.streaming.batches import start_foreach_batch

_LINE_COUNT_COLUMNS = (
    "line_count",
    "blank_lines",
    "broken_lines",
    "dropped_rows",
    "invalid_rows",
    "valid_rows",
)
_FILE_AUDIT_SCHEMA = build_schema(
    file_name=StringType(), **dict.fromkeys(_LINE_COUNT_COLUMNS, LongType())
)

RECORD_SCHEMA = StructType(
    [
        *DOCUMENT_SCHEMA,
        *build_schema(fetch_timestamp=StringType(), record_key=BinaryType()),
    ]
)


def curate_stream(
    fetches: DataFrame,
    table: DatedTable,
    quarantine_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> StreamingQuery:
    """Load each micro-batch exactly once into the table and quarantine, and record its counts."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_delivery(batch_df, table, quarantine_path, load_id, rules)

    return start_foreach_batch(
        prepare_input(fetches), checkpoint, process_batch, trigger_interval
    )


def ingest_jsonl(
    lines: DataFrame,
    table: DatedTable,
    quarantine_path: str,
    malformed_path: str,
    audit_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    *,
    rules: Sequence[Rule] | None = None,
    extra_fields: str | None = None,
) -> StreamingQuery:
    """Curate a stream of ``file_name`` and ``line`` rows, and write per-file audit counts.

    Malformed lines are stored verbatim in ``malformed_path``. The audit counts cover every line
    and can be read with :func:`read_file_audits`.

    The quarantine has a column for every key of a rejected line. Its schema is inferred per
    batch from the rejected lines only, and :func:`~crawlprep.storage.quarantine.read_quarantine`
    merges the batches. A line's validation result must not depend on the rest of its batch, so
    ``rules`` may only reference keys whose types are declared in ``extra_fields``, such as
    ``"attempt bigint"``; otherwise the stream fails to start. Rules see a missing key or a value
    of the wrong type as null.
    """
    parsed_df = parse_stream_lines(lines, extra_fields)
    try:
        build_outcomes(parsed_df, rules)
    except AnalysisException as error:
        raise ValueError(
            f"The rules do not fit the keys in extra_fields: {error}"
        ) from None
    add_all_keys = partial(with_all_keys, extra_fields=extra_fields)
    is_blank = F.col("is_blank")
    is_malformed = F.col("broken_line").isNotNull()
    is_ok = F.col("is_ok")
    audit_columns = {
        "file_name": F.col("file_name"),
        "is_blank": is_blank_line("source_line"),
        "broken_line": F.when(F.col("is_broken"), F.col("source_line")),
    }

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with screen(
            parse_stream_lines(batch_df, extra_fields), rules, audit_columns
        ) as screening:
            audit_df = screening.outcomes.groupBy("file_name").agg(
                F.count("*").alias("line_count"),
                F.count_if(is_blank).alias("blank_lines"),
                F.count_if(is_malformed).alias("broken_lines"),
                F.count_if(~is_ok & ~is_blank & ~is_malformed).alias("dropped_rows"),
                F.count_if(is_ok & ~F.col("is_valid")).alias("invalid_rows"),
                F.count_if("is_valid").alias("valid_rows"),
            )
            malformed_df = screening.outcomes.filter(is_malformed).select(
                "file_name", F.col("broken_line").alias("line")
            )
            load_validated(screening, table, quarantine_path, load_id, add_all_keys)
            append_once(malformed_df, malformed_path, load_id)
            append_once(audit_df, audit_path, load_id)

    return start_foreach_batch(lines, checkpoint, process_batch, trigger_interval)


def read_file_audits(spark: SparkSession, audit_path: str) -> DataFrame:
    """Return the total line count and the counts by outcome for each ingested file."""
    if not files.exists(spark, audit_path):
        return create_literal_df(spark, _FILE_AUDIT_SCHEMA)
    audit_df = spark.read.schema(_FILE_AUDIT_SCHEMA).parquet(audit_path)
    return audit_df.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]
    )


def record_table(spark: SparkSession, path: str) -> DatedTable:
    """Open a document table whose rows also identify their source record."""
    return DatedTable(spark, path, RECORD_SCHEMA)


def publish_each_record_once(
    fetches: DataFrame,
    table: DatedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid records to a :func:`record_table`, skipping duplicates.

    Records are duplicates if all seven standard columns match. Duplicates share a fetch time, so
    the table itself serves as the deduplication state: a batch reads only the keys in the date
    partitions it touches, no matter how long ago the first copy arrived. Only stored keys that
    also occur in the batch are shuffled, and new rows are identified by key before any text is
    shuffled.
    """

    def append_new_records(batch_df: DataFrame, load_id: str) -> None:
        keyed_df = get_valid_rows(batch_df).withColumn(
            "record_key", fingerprint(*STANDARD_COLUMNS)
        )
        indexed_df = conform_to_schema(keyed_df, RECORD_SCHEMA).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        with Workspace(table.spark, "redeliveries") as workspace:
            records = workspace.save(indexed_df)
            stored_keys = table.read(collect_partition_keys(records)).select(
                "record_key"
            )
            matched_keys = semi_join(stored_keys, records.select("record_key"))
            first_row_ids = records.groupBy("record_key").agg(
                F.min("_row").alias("_row")
            )
            new_row_ids = workspace.save(
                first_row_ids.join(matched_keys, "record_key", "left_anti").select(
                    "_row"
                )
            )
            table.append(cluster_by_date(semi_join(records, new_row_ids)), load_id)

    return start_foreach_batch(
        prepare_input(fetches), checkpoint, append_new_records, trigger_interval
    )
