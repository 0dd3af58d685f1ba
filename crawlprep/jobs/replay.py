"""Reprocess quarantined rows that can be repaired from existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlprep.functions import named
from crawlprep.functions.text import is_blank
from crawlprep.operators.enrich import enrich
from crawlprep.operators.joins import lookup_join, semi_join
from crawlprep.operators.validate import Rule, standard_rules, validate
from crawlprep.schema import DOCUMENT_SCHEMA, create_literal_df
from crawlprep.storage import files
from crawlprep.storage.appends import append_once
from crawlprep.storage.dated import DatedTable, cluster_by_date
from crawlprep.storage.journal import REPLAYS, Journal
from crawlprep.storage.quarantine import read_quarantine
from crawlprep.storage.workspace import Workspace

_REPLAY = "replay"
_IDENTITY_COLUMNS = ("url", "doc_id", "fetch_date", "content_hash")


def _ledger_path(table: DatedTable) -> str:
    return files.join(table.path, "_replayed", "rows")


def replayed_rows(table: DatedTable) -> DataFrame:
    """Read the key columns of rows published by replays. This ledger survives table rewrites."""
    schema = StructType([DOCUMENT_SCHEMA[name] for name in _IDENTITY_COLUMNS])
    if not files.exists(table.spark, _ledger_path(table)):
        return create_literal_df(table.spark, schema)
    return table.spark.read.schema(schema).parquet(_ledger_path(table))


def find_unambiguous_ids(
    documents: DataFrame, replayed_df: DataFrame, urls_df: DataFrame
) -> DataFrame:
    """Return ``known_id`` for each URL in ``urls_df`` that maps to exactly one ``doc_id``.

    Documents published by earlier replays are excluded so they cannot drive further repairs.
    """
    deltas_df = documents.select(*_IDENTITY_COLUMNS, F.lit(1).alias("copies")).union(
        replayed_df.select(*_IDENTITY_COLUMNS, F.lit(-1))
    )
    id_ranges_df = (
        semi_join(deltas_df, urls_df)
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
        .groupBy("url")
        .agg(F.min("doc_id").alias("known_id"), F.max("doc_id").alias("last_id"))
    )
    return id_ranges_df.filter(F.col("known_id") == F.col("last_id")).drop("last_id")


def repair_rejected_rows(
    rejected_df: DataFrame, known_ids_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Repair and revalidate quarantined rows.

    HTML that produced empty text is set to null so extraction falls back to the plain text, and
    blank ids are filled with the URL's ``known_id``. Returns the document columns plus
    ``original``, which holds the input row if it is still invalid.
    """
    doc_id = F.col("doc_id").cast("string")
    repaired_df = lookup_join(rejected_df, known_ids_df, "url").withColumns(
        {
            "_original": F.struct([named(name) for name in rejected_df.columns]),
            "raw_html": F.when(~F.col("text").eqNullSafe(""), F.col("raw_html")),
            "doc_id": F.coalesce(F.when(is_blank(doc_id), F.col("known_id")), doc_id),
        }
    )
    original = F.when(~F.col("is_valid"), F.col("_original")).alias("original")
    return validate(enrich(repaired_df), rules).select(*DOCUMENT_SCHEMA.names, original)


def find_codes_without_rule(
    rejected_df: DataFrame, rules: Sequence[Rule] | None = None
) -> list[str]:
    """Return the quarantine's error codes that a replay with ``rules`` would not recheck."""
    rule_codes = {rule.code for rule in (standard_rules() if rules is None else rules)}
    codes_df = rejected_df.select(F.explode("validation_errors")).dropna().distinct()
    return sorted({code for (code,) in codes_df.collect()} - rule_codes)


def replay_quarantine(
    table: DatedTable, quarantine_path: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Publish quarantined rows that are valid after repair, leaving the rest unchanged.

    If the table was built with custom ``rules``, pass the same ones here. Returns all rows after
    repair, with ``is_valid`` marking those published. The result is checkpointed before either
    output is modified, so the next call resumes an interrupted replay.
    """
    spark = table.spark
    journal = Journal(spark, table.path, REPLAYS)
    pending_replays = journal.unfinished()
    if pending_replays:
        replay_id, details = pending_replays.popitem()
    else:
        table.settle()
        workspace = Workspace(spark, _REPLAY)
        rejected_df = read_quarantine(spark, quarantine_path)
        missing_id_urls_df = rejected_df.filter(is_blank("doc_id")).select("url")
        known_ids_df = workspace.save(
            find_unambiguous_ids(table.read(), replayed_rows(table), missing_id_urls_df)
        )
        workspace.save(
            repair_rejected_rows(rejected_df, known_ids_df, rules), "outcome"
        )
        workspace.discard(known_ids_df)
        replay_id = files.generate_unique_name(_REPLAY)
        details = {"outcome": workspace.path("outcome"), "quarantine": quarantine_path}
        journal.begin(replay_id, **details)

    result_df = spark.read.parquet(details["outcome"])
    repaired_df = result_df.drop("original")
    table.append(cluster_by_date(repaired_df.filter("is_valid")), replay_id)
    published_df = repaired_df.filter("is_valid").select(*_IDENTITY_COLUMNS)
    append_once(published_df, _ledger_path(table), replay_id, stem="ledger")
    invalid_df = result_df.filter("NOT is_valid").select("original.*")
    invalid_df.write.mode("overwrite").parquet(details["quarantine"])
    journal.finish(replay_id)
    return repaired_df
