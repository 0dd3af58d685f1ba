from collections import Counter

import pytest

from crawlprep.llm.sharding import Shard, ShardTree, assign_shards, place, write_shards
from tests.helpers import collect_multiset, get_physical_plan, collect_dicts
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns

TREE = ShardTree.regular(regions=2, racks=2, shards=4)
NUM_ROWS = 20_000


def places(spark, tree: ShardTree) -> dict[int, tuple[int, int, int]]:
    placements_df = place(spark.range(NUM_ROWS).toDF("doc_id"), tree)
    return {doc_id: tuple(path) for doc_id, *path in collect_multiset(placements_df)}


def collect_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> list[tuple]:
    old_paths = places(spark, old_tree)
    new_paths = places(spark, new_tree)
    return [
        (old_paths[doc_id], new_paths[doc_id])
        for doc_id in old_paths
        if old_paths[doc_id] != new_paths[doc_id]
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(1, 0, 3, 4)
    sizes = Counter(places(spark, ShardTree((*shards, Shard(1, 1, 4, 0)))).values())
    assert sizes == {
        s[:3]: pytest.approx(NUM_ROWS * s.weight / 10, rel=0.07) for s in shards
    }


@pytest.mark.parametrize("tree", [TREE, TREE.grown()])
def test_adding_shard_moves_rows_only_to_new_shard(spark, tree):
    moves = collect_shard_moves(spark, tree, tree.grown())
    num_shards = len(tree.shards)
    assert {new_path[2] for _, new_path in moves} == {num_shards}
    assert len(moves) == pytest.approx(NUM_ROWS / (num_shards + 1), rel=0.1)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    intra_rack_moves = collect_shard_moves(
        spark, TREE, TREE.reweighted(0, 1.5).reweighted(1, 0.5)
    )
    assert {
        (old_path[:2], new_path[:2]) for old_path, new_path in intra_rack_moves
    } == {((0, 0), (0, 0))}
    for old_path, new_path in collect_shard_moves(spark, TREE, TREE.reweighted(0, 3)):
        divergence_level = next(
            level for level in range(3) if old_path[level] != new_path[level]
        )
        assert new_path[: divergence_level + 1] == (0, 0, 0)[: divergence_level + 1]


def test_slots_are_contiguous_regardless_of_partitioning(spark, workspace):
    rows = [(n, "same") for n in range(3_000)] + make_edge_case_rows()
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "shard", "slot", "region"),
        TREE,
    )
    assert collect_multiset(assigned_df, "doc_id", "text") == Counter(rows)
    assert set(collect_multiset(assigned_df, "_slice")) == {"extra"}
    assert "Python" not in get_physical_plan(assigned_df)
    slots = collect_multiset(assigned_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots.elements())
    assert slots == Counter(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )

    columns = "doc_id", "region", "rack", "shard", "slot"
    write_shards(
        assign_shards(documents(spark, rows, 1), TREE), workspace.path("out"), 100
    )
    assert collect_multiset(
        spark.read.parquet(workspace.path("out")), *columns
    ) == collect_multiset(assigned_df, *columns)


def test_accepts_empty_input_and_rejects_invalid_trees(spark):
    assert collect_dicts(assign_shards(documents(spark, []), TREE)) == []
    for shards in [(), (Shard(0, 0, 0, 0),), (Shard(0, 0, 0), Shard(1, 0, 0))]:
        with pytest.raises(ValueError):
            ShardTree(shards)
