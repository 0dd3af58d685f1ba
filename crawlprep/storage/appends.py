"""Idempotent, exactly-once appends to a Parquet directory."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from crawlprep.functions import named
from crawlprep.functions.text import fingerprint
from crawlprep.storage.journal import APPENDS, Journal

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_DUPLICATES_PER_BLOCK = 10_000


def create_tagged_writer(
    df: DataFrame, tag: str, stem: str = "part"
) -> DataFrameWriter:
    """Return a writer that names its files ``<stem>-<tag>.-...`` so they can be found by tag."""
    return (
        df.write.option("mapreduce.output.basename", f"{stem}-{tag}.")
        # Randomize the attempt ID: a crashed job leaves task output in _temporary/<attempt id>,
        # and the next job with the same ID would commit it along with its own.
        .option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
        )
    )


def build_tag_glob(tag: str, stem: str = "part") -> str:
    """Return a glob matching the files that :func:`create_tagged_writer` wrote with this tag."""
    return f"{stem}-{tag}.-*"


def source_file_tag() -> Column:
    """Return the tag of each row's source file, or an empty string if the file is untagged."""
    return F.regexp_extract("_metadata.file_name", r"^part-([\w-]+)\.-", 1)


def append_once(
    df: DataFrame,
    path: str,
    load_id: str,
    partition_by: Sequence[str] = (),
    stem: str = "part",
) -> bool:
    """Append ``df`` to ``path`` under ``load_id``; return False if the load already completed.

    A load ID must always be used with the same rows. If a previous attempt committed only some
    of its files, only the missing rows are written. File names are prefixed with ``stem``, and
    only those starting with ``part`` count as a table's data files.
    """
    spark = df.sparkSession
    journal = Journal(spark, path, APPENDS)
    if journal.is_finished(load_id):
        return False
    if journal.details(load_id) is None:
        journal.begin(load_id)
    else:
        stored_df = (
            spark.read.schema(df.schema)
            .option("pathGlobFilter", build_tag_glob(load_id, stem))
            .parquet(path)
        )
        if stored_df.inputFiles():
            df = _exclude_stored_rows(df, stored_df)
    create_tagged_writer(df, load_id, stem).partitionBy(*partition_by).mode(
        "append"
    ).parquet(path)
    journal.finish(load_id)
    return True


def _exclude_stored_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Like ``df.exceptAll(stored_df)``, but supports maps and avoids skew from duplicate rows."""
    row = F.struct([named(name) for name in df.columns])
    row_hash = fingerprint(F.to_json(row, _MICROSECOND_TIMESTAMP_OPTIONS)).alias("key")
    missing_df = (
        df.select(row_hash, row.alias("row"), F.lit(1).alias("copies"))
        .union(stored_df.select(row_hash, F.lit(None), F.lit(-1)))
        .groupBy("key")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.sum("copies").alias("copies"),
        )
        .filter(F.col("copies") > 0)
    )
    block_size = F.lit(_DUPLICATES_PER_BLOCK)
    blocks_df = missing_df.withColumn(
        "left", F.explode(F.sequence("copies", F.lit(1), -block_size))
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least("left", block_size)))
    return (
        blocks_df.repartition("key", "left")
        .withColumn("copy", copy_index)
        .select("row.*")
    )
