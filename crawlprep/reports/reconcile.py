"""Row-level reconciliation of a stored table and its quarantine against the raw input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlprep.operators.enrich import enrich, filter_successful
from crawlprep.operators.validate import Rule, validate
from crawlprep.schema import DOCUMENT_SCHEMA

MATCH_KEY_COLUMNS = ("doc_id", "url", "fetch_date", "content_hash")


def reconcile(
    fetches: DataFrame,
    documents: DataFrame,
    quarantined: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Return the differences between the stored rows and the output of one run over ``fetches``.

    Rows are matched on ``place`` (``table`` or ``quarantine``) and :data:`MATCH_KEY_COLUMNS` using
    null-safe equality. Each result has ``expected_rows`` and ``stored_rows``, which include
    duplicates, and a ``finding``: ``lost`` if too few rows are stored, ``foreign`` if none are
    expected, and ``doubled`` otherwise. The result is empty if the stored data is consistent.

    The three inputs are unioned and counted in one aggregation instead of being joined. Document
    text is not shuffled, and duplicates are partially aggregated before the shuffle.
    """

    def select_match_keys(
        df: DataFrame, destination: Column, is_expected: bool
    ) -> DataFrame:
        keys = [
            F.col(name).cast(DOCUMENT_SCHEMA[name].dataType)
            for name in MATCH_KEY_COLUMNS
        ]
        return df.select(
            destination.alias("place"), *keys, F.lit(is_expected).alias("is_expected")
        )

    expected_destination = F.when(F.col("is_valid"), "table").otherwise("quarantine")
    counts = (
        select_match_keys(
            validate(enrich(filter_successful(fetches)), rules),
            expected_destination,
            True,
        )
        .union(select_match_keys(documents, F.lit("table"), False))
        .union(select_match_keys(quarantined, F.lit("quarantine"), False))
        .groupBy("place", *MATCH_KEY_COLUMNS)
        .agg(
            F.count_if("is_expected").alias("expected_rows"),
            F.count_if(~F.col("is_expected")).alias("stored_rows"),
        )
    )
    expected = F.col("expected_rows")
    stored = F.col("stored_rows")
    finding = (
        F.when(stored < expected, "lost")
        .when(expected == 0, "foreign")
        .otherwise("doubled")
    )
    return counts.filter(expected != stored).withColumn("finding", finding)


def discrepancies_per_date(differences: DataFrame) -> DataFrame:
    """Count missing, duplicate and unexpected rows from :func:`reconcile` per destination and date.

    A backfill from the input would repair these dates.
    """
    count_diff = F.abs(F.col("stored_rows") - F.col("expected_rows"))
    return differences.groupBy("place", "fetch_date").agg(
        *[
            F.sum(F.when(F.col("finding") == finding, count_diff).otherwise(0)).alias(
                f"{finding}_rows"
            )
            for finding in ("lost", "doubled", "foreign")
        ]
    )
