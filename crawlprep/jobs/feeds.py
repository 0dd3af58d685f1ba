"""Publish multiple feeds with different formats and schemas as a single table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.jobs.curate import publish, require_disjoint_paths
from crawlprep.operators.columns import InputRefused, cast_to_standard_types
from crawlprep.operators.screening import RowCounts
from crawlprep.sources.fetches import read_fetches


def combine_feeds(spark: SparkSession, feeds: Mapping[str, str]) -> DataFrame:
    """Union the feeds (name to path) in the standard schema, adding a ``feed`` column."""
    feed_dfs = []
    for name, path in feeds.items():
        try:
            fetches = cast_to_standard_types(read_fetches(spark, path, infer=False))
            feed_dfs.append(fetches.withColumn("feed", F.lit(name)))
        except InputRefused as exc:
            raise InputRefused(f"{exc} (feed {name})") from None
    return reduce(DataFrame.union, feed_dfs)


def curate_feeds(
    spark: SparkSession,
    feeds: Mapping[str, str],
    output_path: str,
    quarantine_path: str | None = None,
    repartition: int | None = None,
) -> RowCounts:
    """Overwrite the table and quarantine from all feeds; fail before writing if any is rejected."""
    require_disjoint_paths(
        spark, [output_path, quarantine_path], kept=list(feeds.values())
    )
    fetches = combine_feeds(spark, feeds)
    return publish(fetches, output_path, quarantine_path, repartition=repartition)
