"""Approximate nearest-neighbour search by Euclidean distance, using random-projection forests.

A routing tree, built on a bounded sample, partitions the space into cells of about one shard each.
An oversized cell, such as one holding a heavily duplicated vector, is hash-partitioned by id into
several shards. Each shard builds its own forest and calibrates against brute force how many leaves
a search must visit to reach the target recall, so search cost adapts to the data.

A query first searches its home cell. It then visits only the cells that could contain a vector as
close as those already found, so routing does not reduce recall. Candidates from the leaves are
ranked by exact distance, and the top results from all shards are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.llm.batches import (
    as_contiguous_array,
    map_batches,
    map_groups,
    ship_package,
)
from crawlprep.llm.projection_forest import (
    Forest,
    Split,
    route_to_cells,
    build_partition_tree,
)
from crawlprep.operators.joins import lookup_join
from crawlprep.storage.workspace import Workspace

# Target number of vector components per shard or query block.
SHARD_VALUES = 2**20
# Maximum components sampled to build the routing tree, and minimum sampled vectors per cell.
SAMPLED_VALUES, _SAMPLES_PER_CELL = 2**22, 16


@dataclass(frozen=True)
class Router:
    """Routes vectors of the most common dimension (``size``) to cells using ``tree``.

    Each other dimension maps to a single cell.
    """

    size: int
    tree: Split | int

    def route(self, df: DataFrame) -> DataFrame:
        """Assign each row its ``cell`` or, given a ``reach`` column, every cell in that radius."""
        tree = self.tree
        routed = df.withColumn("cell", F.lit(0).cast("long"))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                radii = (
                    batch["reach"].to_numpy() if "reach" in batch.schema.names else None
                )
                for cell, indices in route_to_cells(tree, _to_matrix(batch), radii):
                    yield batch.take(indices).append_column(
                        "cell", pa.array(np.full(len(indices), cell))
                    )

        if isinstance(tree, Split):
            matches_dim = F.col("size") == self.size
            tree_routed = map_batches(
                df.filter(matches_dim), assign_cells, routed.schema.toNullable()
            )
            routed = routed.filter(~matches_dim).union(tree_routed)
        return routed.withColumn("cell", F.concat_ws("/", "size", "cell"))


@dataclass(frozen=True)
class VectorIndex:
    """A router and ``shards``, a materialized table of ``cell``, ``shard`` and ``forest``."""

    router: Router
    shards: DataFrame


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", _is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid).withColumn(
        "size", F.size("vector")
    )


def _assign_parts(
    df: DataFrame, part_col: str, values_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell by id; return the rows with ``part_col`` and part counts per cell."""
    n_parts = F.greatest(
        F.round(F.sum("size") / values_per_part).cast("long"), F.lit(1)
    )
    part_counts = df.groupBy("cell").agg(n_parts.alias(f"{part_col}s"))
    part_id = F.pmod(F.xxhash64("vec_id"), F.col(f"{part_col}s"))
    return (
        lookup_join(df, part_counts, "cell").withColumn(part_col, part_id),
        part_counts,
    )


def _fit_router(vectors: DataFrame, shard_values: int) -> Router:
    most_common = (
        vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    )
    dim, n_vectors = most_common or (1, 0)
    sample_size = min(n_vectors, SAMPLED_VALUES // dim)
    n_cells = min(
        round(dim * n_vectors / shard_values), sample_size // _SAMPLES_PER_CELL
    )
    if n_cells < 2:
        return Router(dim, 0)
    is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)) < sample_size
    sample = (
        vectors.filter((F.col("size") == dim) & is_sampled)
        .limit(2 * sample_size)
        .toArrow()
    )
    if len(sample) < n_cells:
        return Router(dim, 0)
    points = _to_matrix(sample.sort_by("vec_id"))
    return Router(
        dim, build_partition_tree(points, range(n_cells), np.random.default_rng(0))
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        as_contiguous_array(table["vector"])
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )


def build_index(
    vectors: DataFrame,
    *,
    trees: int = 16,
    leaf_size: int = 64,
    k: int = 10,
    recall: float = 0.96,
    shard_values: int = SHARD_VALUES,
) -> VectorIndex:
    """Build an index over ``vectors`` (``vec_id``, ``embedding``), stored as one row per shard.

    Each shard is calibrated on about 100 of its vectors to reach the target ``recall`` at ``k``.
    A row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null
    or non-finite component. Empty input produces an index that returns no results.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        seed = shard["shard"][0].as_py()
        forest = Forest.build(
            ids, _to_matrix(shard), trees, leaf_size, seed
        ).calibrated(k, recall)
        shard_key = shard.select(["cell", "shard"]).slice(0, 1)
        return shard_key.append_column("forest", pa.array([forest.to_bytes()]))

    router = _fit_router(_filter_valid_vectors(vectors), shard_values)
    with Workspace(vectors.sparkSession, "cells") as scratch:
        sharded, _ = _assign_parts(
            scratch.save(router.route(_filter_valid_vectors(vectors))),
            "shard",
            shard_values,
        )
        schema = "cell string, shard long, forest binary"
        shards = map_groups(sharded, ["cell", "shard"], build_shard, schema)
        return VectorIndex(
            router, Workspace(vectors.sparkSession, "forests").save(shards)
        )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int, exact: bool) -> pa.Table:
    results = []
    if len(queries) and len(shard):
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        for query_id, query in zip(queries["vec_id"].to_pylist(), _to_matrix(queries)):
            neighbours = forest.nearest(query_id, query, k, exact)
            results += [
                dict(query_id=query_id, vec_id=i, score=s)
                for i, s in neighbours.items()
            ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    exact: bool = False,
    block_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the distance. Queries have the same schema and validity rules as indexed rows. A
    query never matches its own id or a vector of a different dimension. Ties are broken by the
    smaller id. An id duplicated in the queries or the index is listed once, with its smallest
    distance. Set ``exact`` for a brute-force search.
    """
    workspace = Workspace(queries.sparkSession, "search")
    search_cells = partial(
        _search_cells, index.shards, k=k, exact=exact, block_values=block_values
    )
    home_queries = workspace.save(index.router.route(_filter_valid_vectors(queries)))
    results = search_cells(home_queries)
    if isinstance(index.router.tree, Split):
        results = workspace.save(_select_top_k(results, k))
        kth_distances = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        radius = F.coalesce(
            F.when(F.lit(not exact), F.col("score")), F.lit(float("inf"))
        )
        with_radius = lookup_join(home_queries, kth_distances, "vec_id").withColumn(
            "reach", radius
        )
        rerouted = index.router.route(with_radius.withColumnRenamed("cell", "home"))
        cross_cell_queries = workspace.save(rerouted.filter("cell <> home"))
        results = results.drop("rank").union(search_cells(cross_cell_queries))
    return _select_top_k(results, k)


def _search_cells(
    forests: DataFrame, queries: DataFrame, k: int, exact: bool, block_values: int
) -> DataFrame:
    """Run each query against every shard of the ``cell`` it was routed to."""
    ship_package(queries.sparkSession)
    query_blocks, block_counts = _assign_parts(queries, "block", block_values)
    shard_counts = forests.groupBy("cell").agg((F.max("shard") + 1).alias("shards"))

    def replicate(df: DataFrame, part_counts: DataFrame, part_col: str) -> DataFrame:
        part_ids = F.explode(F.sequence(F.lit(0), F.col(f"{part_col}s") - 1))
        return lookup_join(df, part_counts, "cell", "inner").withColumn(
            part_col, part_ids
        )

    def group_by_task(df: DataFrame, *columns: str):
        task_key = F.concat_ws("/", "cell", "shard", "block").alias("task")
        return df.select(task_key, *columns).groupBy("task")

    search_shard = partial(_search_shard, k=k, exact=exact)
    return (
        group_by_task(
            replicate(query_blocks, shard_counts, "shard"), "vec_id", "vector"
        )
        .cogroup(group_by_task(replicate(forests, block_counts, "block"), "forest"))
        .applyInArrow(
            lambda left, right: search_shard(left, right),
            "query_id long, vec_id long, score double",
        )
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return recall at ``k`` against exact search, or 1 if there are no true neighbours."""
    retrieved = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    ground_truth = search(index, queries, k, exact=True).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(
        F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
    ).first()[0]
