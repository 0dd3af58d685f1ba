import math
from itertools import product

import numpy as np
import pytest

from crawlprep.llm.neighbours import build_index, measure_recall, search
from crawlprep.llm.projection_forest import Forest, route_to_cells, build_partition_tree
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)


def test_search_meets_recall_target_and_returns_exact_distances(spark):
    points = np.random.default_rng(0).normal(size=(6_000, 24))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, shard_values=50_000)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert index.shards.count() == 3
    results = sorted(collect_tuples(search(index, queries_df, block_values=500)))
    assert [row[:2] for row in results] == list(
        product(range(0, 6_000, 100), range(1, 11))
    )
    hits = 0
    for query_id, _, neighbour_id, score in results:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert score == pytest.approx(distances[neighbour_id], rel=1e-12)
        hits += neighbour_id in np.argsort(distances)[1:11]
    assert hits / len(results) >= 0.9
    assert measure_recall(index, queries_df) == pytest.approx(hits / len(results))


def test_forest_returns_few_candidates_for_low_dimensional_data():
    points = np.random.default_rng(0).normal(size=(8_000, 4))
    forest = Forest.build(np.arange(8_000), points, 8, 32, seed=0).calibrated(10, 0.95)
    assert len(forest.candidates(points[0], 10)) < 400


def test_routing_on_clustered_vectors_probes_sublinear_cell_count_with_full_recall():
    rng = np.random.default_rng(0)
    probed_fractions = []
    for n_cells in (4, 32, 256):
        centres = rng.normal(size=(5 * n_cells, 16))
        points = centres.repeat(50, axis=0) + rng.normal(
            scale=0.02, size=(250 * n_cells, 16)
        )
        tree, queries = (
            build_partition_tree(points[::5], range(n_cells), rng),
            points[:: 5 * n_cells],
        )
        distances = np.stack(
            [np.linalg.norm(points - query, axis=1) for query in queries]
        )
        radii = np.sort(distances)[:, 10]
        points_by_cell = dict(route_to_cells(tree, points))
        probes = list(route_to_cells(tree, queries, radii))
        for cell, query_indices in probes:
            distances[np.ix_(query_indices, points_by_cell[cell])] = np.inf
        assert np.all(distances.min(axis=1) > radii)
        probed_fractions.append(
            sum(len(query_indices) for _, query_indices in probes)
            / len(queries)
            / n_cells
        )
    assert probed_fractions[0] > 4 * probed_fractions[1] > 16 * probed_fractions[2]


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(n, [1.0, 0.0]) for n in range(100, 400)] + list(
        enumerate(invalid_vectors, 10)
    )
    rows += [
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [4.0, 5.0]),
        (2, [4.0, 6.0]),
        (None, [4.0, 4.0]),
    ]
    rows += [(3, [1.0, 1.0, 1.0]), (4, [1.0, 1.0, 3.0])]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows), "score", "rank", "size", "shard"
    )
    result_df = search(
        build_index(vectors_df, shard_values=200),
        vectors_df.filter("vec_id <= 100"),
        k=3,
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 100, 5.0),
        (1, 3, 101, 5.0),
        (2, 1, 1, 1.0),
        (2, 2, 100, math.sqrt(34)),
        (2, 3, 101, math.sqrt(34)),
        (3, 1, 4, 2.0),
        (4, 1, 3, 2.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.0),
        (100, 3, 103, 0.0),
    ]


def test_handles_empty_input(spark):
    empty_df = create_vectors_df(spark, [])
    single_vector_df = create_vectors_df(spark, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_vector_df).count()
        == search(build_index(single_vector_df), empty_df).count()
        == 0
    )
