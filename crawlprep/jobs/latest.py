"""Maintain a table with the latest version of each document."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from crawlprep.operators.enrich import get_valid_rows
from crawlprep.operators.joins import lookup_join, semi_join
from crawlprep.schema import conform_to_schema, build_schema
from crawlprep.storage.keyed import KeyedTable
from crawlprep.storage.workspace import Workspace

LATEST_SCHEMA = build_schema(
    doc_id=StringType(),
    url=StringType(),
    domain=StringType(),
    fetched_at=TimestampType(),
    text=StringType(),
    content_length=IntegerType(),
    content_hash=StringType(),
)


def newest_per_id(versions: DataFrame) -> DataFrame:
    """Return the latest fetch for each ``doc_id``.

    Null timestamps count as oldest; ties are broken by the greatest content hash, then URL.
    Spark keeps only the top row per id in each partition before the shuffle, so hot keys do not
    cause skew.
    """
    newest_first = Window.partitionBy("doc_id").orderBy(
        F.desc_nulls_last("fetched_at"), F.desc("content_hash"), F.desc("url")
    )
    ranked_df = versions.withColumn("_rank", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def open_latest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the latest-version table at ``path``, keyed by ``doc_id``."""
    return KeyedTable(spark, path, LATEST_SCHEMA, newest_per_id, key="doc_id")


def merge_crawl(table: KeyedTable, fetches: DataFrame) -> None:
    """Upsert new and updated documents. Merges are idempotent and order-independent.

    Versions are compared using only the key and three small ordering columns, and only new or
    newer rows are written. Stored text is not read, and a crawl with no changes writes nothing.
    """
    version = F.struct("fetched_at", "content_hash", "url")
    existing_df = table.read_unmerged().select("doc_id", version.alias("_rank"))
    if not existing_df.inputFiles():
        table.upsert(get_valid_rows(fetches))
        return
    with Workspace(table.spark, "merge") as workspace:
        incoming_df = workspace.save(
            conform_to_schema(get_valid_rows(fetches), LATEST_SCHEMA)
        )
        matched_df = semi_join(existing_df, incoming_df.select("doc_id"))
        latest_df = workspace.save(
            matched_df.groupBy("doc_id").agg(F.max("_rank").alias("_best"))
        )
        is_newer = F.col("_best").isNull() | (version > F.col("_best"))
        upserts_df = lookup_join(incoming_df, latest_df, "doc_id").filter(is_newer)
        if not upserts_df.isEmpty():
            table.upsert(upserts_df)
