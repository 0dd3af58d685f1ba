"""Hash-partition documents into blocks of bounded size, even when duplicate rows cause skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.batches import CHUNK_BYTES
from crawlprep.llm.columns import row_digest, text_bytes
from crawlprep.operators.joins import lookup_join
from crawlprep.storage.workspace import Workspace


class DocumentBlocks:
    """Documents partitioned into ``count`` blocks of about ``block_bytes`` each.

    ``rows`` has ``doc_id``, ``text`` (bytes), ``digest`` (a hash of both) and ``block`` (derived
    from the digest), so rows with the same id and text land in the same block. A hot key, meaning
    a digest whose duplicates would overflow a block, is deduplicated map-side to a single row.
    """

    def __init__(
        self, docs: DataFrame, workspace: Workspace, block_bytes: int = CHUNK_BYTES
    ):
        rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        self._every_copy = rows = rows.withColumn("digest", row_digest())
        digest_stats = workspace.save(
            rows.groupBy("digest").agg(
                F.count("*").alias("copies"), F.max(F.length("text") + 32).alias("size")
            )
        )
        group_bytes = F.col("copies") * F.col("size")
        is_hot_key = (F.col("copies") > 1) & (group_bytes > block_bytes)
        self._crowds = digest_stats.filter(is_hot_key).select(
            "digest", F.lit(True).alias("is_crowd")
        )
        self._n_crowds, total_bytes = digest_stats.agg(
            F.count_if(is_hot_key),
            F.sum(F.when(is_hot_key, F.col("size")).otherwise(group_bytes)),
        ).first()
        if self._n_crowds:
            regular_df, hot_df = self._split(rows)
            rows = regular_df.union(workspace.save(hot_df.distinct()))
        self.count = 1 + (total_bytes or 0) // block_bytes
        self.rows = rows.withColumn(
            "block", F.pmod("digest", F.lit(self.count)).cast("int")
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by digest into regular rows and hot-key rows."""
        flagged_df = lookup_join(
            df, self._crowds, "digest", lookup_bytes=32 * self._n_crowds
        )
        regular_df = flagged_df.filter("is_crowd IS NULL")
        hot_df = flagged_df.filter("is_crowd")
        return regular_df.select(df.columns), hot_df.select(df.columns)

    def for_every_copy(self, results: DataFrame) -> DataFrame:
        """Expand results to one row per input document, restoring hot-key duplicates.

        ``results`` must have a ``digest`` and numeric columns for each row of ``rows``.
        """
        if self._n_crowds:
            regular_df, hot_df = self._split(results)
            digests = self._every_copy.select("digest")
            row_bytes = 16 * len(results.columns)
            expanded_df = lookup_join(
                digests, hot_df, "digest", "inner", row_bytes * self._n_crowds
            )
            results = regular_df.unionByName(expanded_df)
        return results.drop("digest")
