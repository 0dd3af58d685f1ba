"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to the workspace, which truncates the lineage and avoids a full
recomputation after an executor is lost. A checkpoint is deleted once the next one is written.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.operators.joins import byte_size, lookup_join
from crawlprep.storage.workspace import Workspace


def follow_chains(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve ``links`` (``node``, ``target``; one row per node) to each node's final target.

    Returns ``node``, its final ``target`` and the number of ``hops`` to it; the last two are null
    if the chain leads into a cycle. Uses pointer jumping, so each iteration doubles the distance
    covered. Once an iteration resolves no chain, only cycles remain.
    """
    initial_df = links.select("node", "target", F.lit(1).cast("long").alias("hops"))
    current_df = initial_df.withColumn("ended", F.lit(False))
    resolved_dfs: list[DataFrame] = []
    resolved_bytes = 0
    pending_bytes = current_df.agg(byte_size(current_df)).first()[0]
    while pending_bytes:
        pending_df = current_df.filter("NOT ended")
        lookup_df = reduce(DataFrame.union, resolved_dfs, pending_df).toDF(
            "target", "next", "rest", "done"
        )
        joined_df = lookup_join(
            pending_df, lookup_df, "target", lookup_bytes=resolved_bytes + pending_bytes
        )
        current_df = workspace.save(
            joined_df.select(
                "node",
                F.coalesce("next", "target").alias("target"),
                (F.col("hops") + F.zeroifnull("rest")).alias("hops"),
                F.coalesce("done", F.lit(True)).alias("ended"),
            )
        )
        bytes_by_status = dict(
            current_df.groupBy("ended").agg(byte_size(current_df)).collect()
        )
        if True not in bytes_by_status:
            break
        resolved_dfs.append(current_df.filter("ended"))
        resolved_bytes = resolved_bytes + bytes_by_status[True]
        pending_bytes = bytes_by_status.get(False, 0)

    chains_df = reduce(DataFrame.union, resolved_dfs, current_df.filter("NOT ended"))
    return chains_df.select(
        "node",
        *[
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ]
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    ``edges`` has two columns. Uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases
    the number of edges and converges when every component is a star around its smallest node.
    """
    src, dst = (F.col(name) for name in edges.columns)
    edges = workspace.save(
        edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while True:
        needs_iteration, lookup_bytes = _check_convergence(edges)
        if not needs_iteration:
            break
        for step in (_large_star, _small_star):
            previous_edges, edges = edges, workspace.save(step(edges, lookup_bytes))
            workspace.discard(previous_edges)
    leaves_df = edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    roots_df = (
        edges.select("low").distinct().select("low", F.col("low").alias("component"))
    )
    return leaves_df.union(roots_df)


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether any component is not yet a star, and an upper bound on lookup size in bytes."""
    endpoints = F.array(
        F.struct(F.col("high").alias("node"), F.lit(True).alias("is_high")),
        F.struct(F.col("low").alias("node"), F.lit(False).alias("is_high")),
    )
    nodes_df = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high"))
    )
    needs_iteration, node_count, max_node_bytes = nodes_df.agg(
        F.bool_or(F.col("is_high") & (F.col("degree") > 1)),
        F.count("*"),
        F.max(F.octet_length(F.col("node").cast("string"))),
    ).first()
    return bool(needs_iteration), node_count * 2 * (16 + (max_node_bytes or 0))


def _get_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, _get_min_neighbours(edges, "low"), "low", lookup_bytes=size
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges, _get_min_neighbours(edges, "high"), "high", "inner", size
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
