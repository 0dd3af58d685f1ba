"""Assign documents to shards by rendezvous hashing over a weighted region/rack/shard tree.

At each level, every child is scored ``ln(u) / weight``, where ``u`` is a hash of the key and the
child's path. The highest score is selected, as in CRUSH straw buckets (Weil et al., 2006).
Children are therefore selected in proportion to their weights. Scores are independent of
siblings, so changing a shard's weight only moves rows into or out of the subtrees containing
that shard. The implementation uses only built-in Spark expressions.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlprep.functions import unique_column_names

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Weighted shard topology. The weight of a rack or region is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("Each shard number may occur only once")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or min(weights) < 0:
            raise ValueError("Weights must not be negative, and one must be above zero")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build a uniform tree with ``racks`` per region and ``shards`` per rack, numbered from 0."""
        locations = product(range(regions), range(racks), range(shards))
        return cls(
            tuple(
                Shard(region, rack, n) for n, (region, rack, _) in enumerate(locations)
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one more shard, in a new region. Rows move only to the new shard."""
        region = max(shard.region for shard in self.shards) + 1
        shard_id = max(shard.shard for shard in self.shards) + 1
        return ShardTree((*self.shards, Shard(region, 0, shard_id, weight)))

    def reweighted(self, shard_id: int, weight: float) -> "ShardTree":
        """Return a tree with one shard's weight changed. A weight of zero drains the shard."""
        return ShardTree(
            tuple(
                s._replace(weight=weight) if s.shard == shard_id else s
                for s in self.shards
            )
        )

    def children(self, level: int) -> dict[tuple[int, ...], Counter]:
        """Return the nonzero node weights at ``level``, keyed by parent path."""
        weights_by_parent: dict[tuple[int, ...], Counter] = {}
        for shard in self.shards:
            if shard.weight:
                weights_by_parent.setdefault(shard[:level], Counter())[
                    shard[level]
                ] += shard.weight
        return weights_by_parent


def _rendezvous_score(key: Column, path: Sequence[int], weight: float) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(key, F.lit("/".join(map(str, path)))), 12
    )
    return F.log((hash_bits + 0.5) / 2.0**52) / weight


def _select_child(
    key: Column, parent: Sequence[int], weights: Iterable[tuple[int, float]]
) -> Column:
    scores = [
        F.struct(
            _rendezvous_score(key, (*parent, child), weight).alias("draw"),
            F.lit(child).alias("child"),
        )
        for child, weight in weights
    ]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["child"]


def place(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", names: Sequence[str] = LEVELS
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns (or custom ``names``) without a shuffle.

    Placement depends only on the key and the tree. Rows with equal keys are colocated, as are
    rows with null keys. At each level, only the children of the row's current node are scored.
    """
    (key_col,) = unique_column_names(df, "key")
    df = df.withColumn(key_col, F.coalesce(F.col(key).cast("string"), F.lit("")))
    for level, name in enumerate(names):
        case_expr = None
        for parent, weights in tree.children(level).items():
            in_parent = F.lit(True)
            for ancestor_col, node in zip(names, parent):
                in_parent &= F.col(ancestor_col) == node
            child = _select_child(F.col(key_col), parent, weights.items())
            case_expr = (
                F.when(in_parent, child)
                if case_expr is None
                else case_expr.when(in_parent, child)
            )
        df = df.withColumn(name, case_expr)
    return df.drop(key_col)


def assign_slots(
    placed_df: DataFrame, identity: Sequence[str] = ("doc_id",), num_slices: int = 1024
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each shard.

    Rows are ordered pseudorandomly by the hash of the ``identity`` columns, so the order does not
    depend on the input partitioning. Rows with equal values in those columns get consecutive
    slots. Each shard is split into ``num_slices`` slices that are numbered in parallel; the
    broadcast offset table has one row per slice.
    """
    slice_col, offset_col, row_number_col = unique_column_names(
        placed_df, "slice", "first", "number"
    )
    row_hash = F.xxhash64(*identity)
    sliced_df = placed_df.withColumn(slice_col, F.pmod(row_hash, F.lit(num_slices)))
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(slice_col)
    ) - F.col("count")
    offsets_df = (
        sliced_df.groupBy("shard", slice_col)
        .count()
        .select("shard", slice_col, offset.alias(offset_col))
    )
    slice_window = Window.partitionBy("shard", slice_col).orderBy(row_hash, *identity)
    return (
        sliced_df.withColumn(row_number_col, F.row_number().over(slice_window))
        .join(F.broadcast(offsets_df), ["shard", slice_col])
        .withColumn("slot", F.col(offset_col) + F.col(row_number_col) - 1)
        .drop(slice_col, offset_col, row_number_col)
    )


def assign_shards(
    docs: DataFrame, tree: ShardTree, identity: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, keeping all rows including duplicates.

    Placement depends only on ``doc_id``, so null, empty and very long texts need no special
    handling. Empty input produces empty output.
    """
    return assign_slots(place(docs, tree), identity)


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by ``region=/rack=/shard=``, with a contiguous slot range per file.

    The path must not already exist. Each shard is written by up to one task per slot range.
    """
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = assigned_df.repartition("shard", file_index).sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *LEVELS
    ).parquet(path)
