"""Data quality checks that audit a stored document table against the job's invariants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.functions.text import content_hash, is_blank, normalize_whitespace
from crawlprep.functions.urls import domain


def get_violation_conditions() -> dict[str, Column]:
    """Map each check name to a condition that is true for rows that violate it."""
    marked_valid = F.col("is_valid") & (F.size("validation_errors") == 0)
    return {
        "blank_values": is_blank("doc_id") | is_blank("url") | is_blank("text"),
        "untidy_texts": F.col("text") != normalize_whitespace("text"),
        "wrong_domains": ~F.col("domain").eqNullSafe(domain()),
        "wrong_lengths": ~F.col("content_length").eqNullSafe(F.length("text")),
        "wrong_hashes": ~F.col("content_hash").eqNullSafe(content_hash()),
        "marked_invalid": ~marked_valid.eqNullSafe(True),
    }


def audit_documents(documents: DataFrame) -> DataFrame:
    """Count violations of each check per date; ``is_sound`` is true if there are none.

    Loads, backfills and replays all write to one table, as may other programs. The audit
    recomputes the values derivable from each stored row, in one scan that shuffles only counts.
    """
    conditions = get_violation_conditions()
    counts = documents.groupBy("fetch_date").agg(
        F.count("*").alias("documents"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return counts.withColumn("is_sound", F.greatest(*conditions) == 0)
