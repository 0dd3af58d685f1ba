"""Exact Jaccard self-join on word shingles, using metric-space partitioning to find near duplicates.

Pivots partition a region into Voronoi cells, sets near a boundary are replicated across it, and
the cells are joined recursively (see :mod:`crawlprep.llm.voronoi`). Spark partitions any region
too large for one task, and the recursion continues within a task once the region fits. If pivots
fail to shrink a region, it falls back to a tiled all-pairs comparison that covers every pair of
sets not yet connected.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots cannot provide
the initial partitioning. Exact prefix filtering is used instead: two linked sets must share one of
their rarest shingles, so each set is assigned to the home regions of those shingles. Identical
sets are deduplicated first.

Finding groups skips comparisons between sets that are already connected. Listing every link uses
the same regions and tiles, but treats no sets as already connected.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions import named, unique_column_names
from crawlprep.llm import voronoi
from crawlprep.llm.arrays import (
    mix64,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_starts,
    value_counts,
)
from crawlprep.llm.batches import CHUNK_BYTES, binary_parts, map_groups
from crawlprep.llm.blocks import DocumentBlocks
from crawlprep.llm.census import KeyCounter, KeyOccurrences, SharedKeys
from crawlprep.llm.columns import row_digest
from crawlprep.llm.words import split_words
from crawlprep.operators.graphs import connected_components
from crawlprep.operators.joins import lookup_join
from crawlprep.storage.workspace import Workspace

_PROFILE_SCHEMA = (
    "doc_id long, digest long, n_shingles long, "
    "fingerprint binary, regions array<long>, shingles binary"
)
_MEMBER_COLUMNS = ("region", "node", "label", "shingles")
_CELL_MEMBER_SCHEMA = "region long, node long, label long, shingles binary, sets long, new long, cell long"


class RegionLimit(NamedTuple):
    """Maximum set count and byte size of a region that is joined in a single task."""

    sets: int = 256
    size: int = 8 * 2**20

    def load(self, n_sets: Column, size: Column) -> Column:
        return F.greatest(n_sets / self.sets, size / self.size)


class LinkTables(NamedTuple):
    """Materialized tables returned by :func:`find_near_duplicate_links`."""

    documents: DataFrame
    pairs: DataFrame


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    padded_offsets = offsets_of(n_words + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + padded_offsets[-1]]
    counts = np.maximum(n_words - size + 1, n_words > 0)
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = offsets_of(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(segment_ids(counts), hashes)
    return hashes[distinct_indices], distinct_indices.searchsorted(offsets)


def _find_shingle_occurrences(texts: pa.ChunkedArray, size: int) -> KeyOccurrences:
    hashes, offsets = shingle_sets(texts, size)
    row_indices = segment_ids(np.diff(offsets))
    return KeyOccurrences(hashes, row_indices, row_indices)


def _profile_block(
    block: pa.Table, shared: SharedKeys, size: int, percent: int
) -> pa.Table:
    """Return each row's shingle count, plus its set unless too many shingles are unique to link."""
    hashes, offsets = shingle_sets(block["text"], size)
    counts, home_regions = shared.look_up(hashes)
    set_sizes = np.diff(offsets)
    prefix_lengths = set_sizes - -(-set_sizes * percent // 100) + 1
    n_unique = np.diff(offsets_of(counts == 1)[offsets])
    has_id = block["doc_id"].is_valid().to_numpy()
    packed_sets, fingerprints, regions = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero(has_id & (set_sizes > 0) & (n_unique < prefix_lengths)):
        span = slice(offsets[row], offsets[row + 1])
        rarest = np.argsort(counts[span], kind="stable")[
            n_unique[row] : prefix_lengths[row]
        ]
        packed_sets[row] = hashes[span].tobytes()
        fingerprints[row] = xxhash.xxh3_128_digest(packed_sets[row])
        regions[row] = value_counts(home_regions[span][rarest])[0].tolist()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "digest": block["digest"],
            "n_shingles": set_sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "regions": pa.array(regions, pa.list_(pa.int64())),
            "shingles": pa.array(packed_sets, pa.binary()),
        }
    )


def _unpack_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    data, offsets = binary_parts(members["shingles"])
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _region_sizes(members: DataFrame) -> DataFrame:
    """Return the size of each region with multiple labels, and of its core (most common) label."""
    label_sizes = members.groupBy("region", "label").agg(
        F.count("*").alias("sets"),
        F.sum(F.length("shingles")).alias("size"),
        F.max("parent_sets").alias("parent_sets"),
    )
    regions = label_sizes.groupBy("region").agg(
        F.sum("sets").alias("sets"),
        F.sum("size").alias("size"),
        F.max("parent_sets").alias("parent_sets"),
        F.max(F.struct("sets", "size", "label")).alias("core"),
    )
    has_shrunk = F.col("sets") <= voronoi.MAX_SHARE * F.col("parent_sets")
    return regions.filter(F.col("core.sets") < F.col("sets")).select(
        "region",
        "sets",
        "size",
        F.coalesce(has_shrunk, F.lit(True)).alias("shrunk"),
        *[
            F.col("core")[name].alias(f"core_{name}")
            for name in ("sets", "size", "label")
        ],
    )


def _partition_slice(rows: pa.Table, percent: int) -> pa.Table:
    is_pivot = rows["is_pivot"].to_numpy()
    pivots = rows.filter(is_pivot).sort_by("node")
    members = rows.filter(~is_pivot)
    member_indices = cell_ids = labels = np.zeros(0, np.int64)
    if len(members):
        partition_args = (
            members["label"].to_numpy(),
            _unpack_shingle_sets(pivots),
            pivots["label"].to_numpy(),
        )
        labels, cell_mask = voronoi.partition_by_pivots(
            _unpack_shingle_sets(members), *partition_args, percent
        )
        member_indices, cell_ids = np.nonzero(cell_mask)
    partitioned = members.select([*_MEMBER_COLUMNS, "sets"]).take(member_indices)
    partitioned = partitioned.append_column("new", pa.array(labels[member_indices]))
    return partitioned.append_column("cell", pa.array(cell_ids))


def _partition_large_regions(
    members: DataFrame, percent: int, limit: RegionLimit
) -> DataFrame:
    """Assign members of large regions to cells, replicating a region's pivots to all its slices."""
    member_hash = F.xxhash64("region", "node")
    n_slices = F.ceil(limit.load(F.col("sets"), F.col("size")))
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(member_hash, "node")
    )
    pivots = members.withColumn("rank", rank).filter(
        F.col("rank") <= voronoi.NUM_PIVOTS
    )

    def assign_slices(rows: DataFrame, slice_id: Column, is_pivot: bool) -> DataFrame:
        tagged = rows.withColumn("slice", slice_id).withColumn(
            "is_pivot", F.lit(is_pivot)
        )
        return tagged.select(*_MEMBER_COLUMNS, "sets", "slice", "is_pivot")

    sliced = assign_slices(members, F.pmod(member_hash, n_slices), False).union(
        assign_slices(pivots, F.explode(F.sequence(F.lit(0), n_slices - 1)), True)
    )
    partition_slice = partial(_partition_slice, percent=percent)
    return map_groups(
        sliced, ["region", "slice"], partition_slice, _CELL_MEMBER_SCHEMA
    ).select(
        F.xxhash64("region", "cell").alias("region"),
        "node",
        F.col("new").alias("label"),
        "shingles",
        F.col("sets").alias("parent_sets"),
        F.col("label").alias("old_label"),
    )


def _build_tiles(members: DataFrame, limit: RegionLimit) -> DataFrame:
    """Pair slices into tiles so that any two sets share a tile, unless both have the core label."""
    core_sets = F.col("core_sets")
    core_size = F.col("core_size")
    n_core_slices = F.ceil(2 * limit.load(core_sets, core_size))
    n_other_slices = F.ceil(
        2 * limit.load(F.col("sets") - core_sets, F.col("size") - core_size)
    )
    is_core = F.col("label") == F.col("core_label")
    member_hash = F.xxhash64("region", "node")
    slice_id = F.when(
        is_core, n_other_slices + F.pmod(member_hash, n_core_slices)
    ).otherwise(F.pmod(member_hash, n_other_slices))
    paired_slices = F.sequence(
        F.lit(0),
        F.when(is_core, n_other_slices).otherwise(n_other_slices + n_core_slices) - 1,
    )
    tile_id = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    return (
        members.withColumn("own", slice_id)
        .withColumn("other", F.explode(paired_slices))
        .select(tile_id.alias("region"), *_MEMBER_COLUMNS[1:])
    )


def _find_spanning_edges(members: pa.Table, percent: int) -> pa.Table:
    members = members.sort_by([("region", "ascending"), ("node", "ascending")])
    sets = _unpack_shingle_sets(members)
    labels = members["label"].to_numpy()
    region_offsets = [*run_starts(members["region"].to_numpy()), len(members)]
    edges = {
        (src, dst)
        for start, end in zip(region_offsets, region_offsets[1:])
        for src, dst in voronoi.join_region(sets[start:end], labels[start:end], percent)
        if src != dst
    }
    src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T.copy()
    return pa.table({"one": src, "other": dst})


def _find_all_edges(members: pa.Table, percent: int) -> pa.Table:
    members = members.sort_by([("region", "ascending"), ("node", "ascending")])
    sets = _unpack_shingle_sets(members)
    nodes = members["node"].to_numpy()
    region_offsets = [*run_starts(members["region"].to_numpy()), len(members)]
    edges = []
    for start, end in zip(region_offsets, region_offsets[1:]):
        _, adjacency = voronoi.compare_sets(sets[start:end], sets[start:end], percent)
        edges.append(nodes[start + np.argwhere(np.triu(adjacency, 1))])
    src, dst = np.concatenate(edges).T.copy()
    return pa.table({"one": src, "other": dst})


def _compute_edges(
    members: DataFrame,
    percent: int,
    limit: RegionLimit,
    scratch: Workspace,
    every_link: bool = False,
) -> DataFrame:
    """Return edges that yield the same connected components as the links within the regions.

    With ``every_link``, return every link at least once, with the lower node first.
    """
    load = limit.load(F.col("sets"), F.col("size"))
    fits_in_task = (load <= 1) | (F.col("sets") <= 2)
    needs_split = ~fits_in_task & F.col("shrunk")
    needs_tiling = ~fits_in_task & ~F.col("shrunk")
    tiled_load = 4 * load * (1 + load * (1 - F.col("core_sets") / F.col("sets")))
    join_inputs, edge_dfs, n_tasks = [], [], 1
    while True:
        sizes = scratch.save(_region_sizes(members))
        n_regions, n_to_split, n_to_tile, total_load = sizes.agg(
            F.count("*"),
            F.count_if(needs_split),
            F.count_if(needs_tiling),
            F.sum(F.when(fits_in_task, load).when(needs_tiling, tiled_load)),
        ).first()
        n_tasks += int(total_load or 0)
        with_sizes = lookup_join(
            members, sizes, "region", "inner", 16 * len(sizes.columns) * n_regions
        )
        join_inputs.append(with_sizes.filter(fits_in_task).select(*_MEMBER_COLUMNS))
        if n_to_tile:
            join_inputs.append(_build_tiles(with_sizes.filter(needs_tiling), limit))
        if not n_to_split:
            break
        members = scratch.save(
            _partition_large_regions(with_sizes.filter(needs_split), percent, limit)
        )
        if every_link:
            members = members.withColumn("label", F.col("node"))
        else:
            edge_dfs.append(members.select("old_label", "label"))

    task_id = F.pmod(F.xxhash64("region"), F.lit(n_tasks))
    batched = reduce(DataFrame.union, join_inputs).withColumn("task", task_id)
    find_edges = partial(
        _find_all_edges if every_link else _find_spanning_edges, percent=percent
    )
    return reduce(
        DataFrame.union,
        edge_dfs,
        map_groups(batched, "task", find_edges, "one long, other long"),
    )


def _build_profiles(
    blocks: DocumentBlocks, shingle_words: int, percent: int, scratch: Workspace
) -> DataFrame:
    with Workspace(scratch.spark, "census") as count_workspace:
        find_occurrences = partial(_find_shingle_occurrences, size=shingle_words)
        profile_block = partial(_profile_block, size=shingle_words, percent=percent)
        return scratch.save(
            KeyCounter(blocks, find_occurrences, count_workspace).map_blocks(
                profile_block, _PROFILE_SCHEMA
            )
        )


def _initial_region_members(distinct_sets: DataFrame) -> DataFrame:
    return distinct_sets.select(
        F.explode("regions").alias("region"),
        "node",
        F.col("node").alias("label"),
        "shingles",
        F.lit(None).cast("long").alias("parent_sets"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = CHUNK_BYTES,
    limit: RegionLimit = RegionLimit(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words``
    words; a shorter text forms a single shingle. Words are split on ASCII whitespace, and A-Z are
    lowercased. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent, and ``component_id`` is the smallest id in the connected component. No link is missed.

    Null texts and texts without words have no links. Rows that share an id keep their own shingle
    counts but belong to one component. Rows with a null id have no links and a null component.
    Texts are never truncated, and empty input produces empty output.
    ``block_bytes`` and ``limit`` only affect how the work is partitioned.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    spark = docs.sparkSession
    with Workspace(spark, "jaccard") as scratch:
        blocks = DocumentBlocks(docs, scratch, block_bytes)
        profiles = _build_profiles(blocks, shingle_words, percent, scratch)

        candidates = profiles.filter(F.col("fingerprint").isNotNull())
        distinct_sets = scratch.save(
            candidates.groupBy("fingerprint").agg(
                F.min("doc_id").alias("node"),
                F.first("regions").alias("regions"),
                F.first("shingles").alias("shingles"),
            )
        )
        members = _initial_region_members(distinct_sets)
        doc_to_node = lookup_join(
            candidates.select("doc_id", "fingerprint"),
            distinct_sets.select("fingerprint", "node"),
            "fingerprint",
        )
        edges = _compute_edges(members, percent, limit, scratch).union(
            doc_to_node.drop("fingerprint")
        )
        components = connected_components(edges, scratch).toDF("doc_id", "component_id")
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        groups = profiles.join(components, "doc_id", "left").select(
            "digest", "doc_id", "n_shingles", component_id
        )
        return Workspace(spark, "near-duplicates").save(blocks.for_every_copy(groups))


def find_near_duplicate_links(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = CHUNK_BYTES,
    limit: RegionLimit = RegionLimit(),
) -> LinkTables:
    """Return the links behind :func:`find_near_duplicate_groups` as document counts and set pairs.

    ``documents`` has one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``n_links`` (the
    number of other documents it links to) and ``representative`` (the smallest id with the same
    shingle set). Rows with the same id and text count as one document. ``pairs`` has one row per
    linked pair of distinct sets, with their representatives ``one`` and ``other`` in ascending order.

    Identical sets are compared once and weighted by their count. The number of pairs, and so the
    cost, is quadratic in the number of distinct sets that link to each other.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    spark = docs.sparkSession
    with Workspace(spark, "jaccard") as scratch:
        blocks = DocumentBlocks(docs, scratch, block_bytes)
        profiles = _build_profiles(blocks, shingle_words, percent, scratch)
        candidates = profiles.filter(F.col("fingerprint").isNotNull()).dropDuplicates(
            ["digest"]
        )
        distinct_sets = scratch.save(
            candidates.groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("representative"),
                F.count("*").alias("copies"),
                F.first("regions").alias("regions"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        links = _compute_edges(
            _initial_region_members(distinct_sets),
            percent,
            limit,
            scratch,
            every_link=True,
        )
        links, lookup_bytes = scratch.save(links.distinct()), 48 * distinct_sets.count()
        for endpoint in ("one", "other"):
            node_lookup = distinct_sets.select("node", "representative", "copies")
            node_lookup = node_lookup.toDF(
                endpoint, f"{endpoint}_id", f"{endpoint}_copies"
            )
            links = scratch.save(
                lookup_join(links, node_lookup, endpoint, "inner", lookup_bytes)
            )

        weights = distinct_sets.select("node", (F.col("copies") - 1).alias("n_links"))
        weights = weights.union(links.select("one", "other_copies"))
        weights = weights.union(links.select("other", "one_copies"))
        link_counts = weights.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        link_counts = distinct_sets.join(link_counts, "node").select(
            "fingerprint", "representative", "n_links"
        )
        doc_profiles = profiles.drop("regions", "shingles")
        doc_link_counts = lookup_join(
            doc_profiles, scratch.save(link_counts), "fingerprint"
        ).select(
            "digest",
            "doc_id",
            "n_shingles",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("representative", "doc_id").alias("representative"),
        )
        id_cols = "one_id", "other_id"
        pairs = links.select(
            F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
        )
        output_workspace = Workspace(spark, "near-duplicate-links")
        return LinkTables(
            output_workspace.save(blocks.for_every_copy(doc_link_counts)),
            output_workspace.save(pairs),
        )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and rows with a null id.

    Rows with the same id and text are deduplicated. See :func:`find_near_duplicate_groups`.
    """
    groups = find_near_duplicate_groups(docs, **options)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    deduped = docs.join(duplicate_ids.distinct(), "doc_id", "left_anti")
    if not groups.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        # Partition by a struct: with doc_id as a separate key, Spark would reuse the join's
        # shuffle for the window and could no longer split a skewed id.
        dedup_window = Window.partitionBy(F.struct("doc_id", row_digest())).orderBy(
            "doc_id"
        )
        (row_num_col,) = unique_column_names(docs, "copy")
        deduped = deduped.withColumn(
            row_num_col, F.row_number().over(dedup_window)
        ).filter(F.col(row_num_col) == 1)
    return deduped.select(*map(named, docs.columns))
