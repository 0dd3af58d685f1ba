import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlprep.llm import voronoi
from crawlprep.llm.jaccard_join import (
    RegionLimit,
    find_near_duplicate_groups,
    find_near_duplicate_links,
    remove_near_duplicates,
)
from tests.helpers import collect_multiset, get_physical_plan
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def get_shingles(text) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def reference_jaccard_clusters(rows, percent=80) -> Counter:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if meets_jaccard_threshold(x, y, percent)
    ]
    component_by_id = find_connected_components(dict(sets_with_id), pairs)
    return Counter(
        (doc_id, len(shingles), component_by_id.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_groups():
    """Build near-duplicates around the threshold, a chain of successive edits, and texts sharing a passage."""
    base_text, passage, chain_text = (
        generate_text(1, 120),
        generate_text(2, 70),
        generate_text(3, 100),
    )
    texts = [apply_random_edits(base_text, n, n % 5, vocabulary=3) for n in range(110)]
    texts += [chain_text := apply_random_edits(chain_text, n, 2) for n in range(30)]
    texts += [f"{passage} {generate_text(100 + n, 3 + n % 12)}" for n in range(50)]
    texts += [
        apply_random_edits(f"{passage} {generate_text(200 + n % 6, 60)}", n, n % 2)
        for n in range(36)
    ]
    texts += [generate_text(300 + n, 30) for n in range(20)] + [
        base_text.replace("ka", "KA")
    ] * 10
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = make_near_duplicate_groups() + make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "component_id"
    )
    assert collect_multiset(
        find_near_duplicate_groups(docs)
    ) == reference_jaccard_clusters(rows)


@pytest.mark.parametrize("percent", [80, 60])
def test_groups_match_brute_force_when_regions_are_split_and_tiled(
    spark, as_if_large, percent
):
    rows = make_near_duplicate_groups()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows),
        percent=percent,
        block_bytes=20_000,
        limit=RegionLimit(sets=12),
    )
    assert collect_multiset(groups_df) == reference_jaccard_clusters(rows, percent)


def test_link_counts_and_pairs_match_brute_force_across_cells_and_tiles(spark):
    rows = (
        make_near_duplicate_groups()
        + make_edge_case_rows()
        + [(700, generate_text(700, 200))] * 40
    )
    shingles_by_row = {
        row: get_shingles(row[1])
        for row in rows
        if row[0] is not None and get_shingles(row[1])
    }
    min_id_by_set = {
        shingles: row[0]
        for row, shingles in sorted(shingles_by_row.items(), reverse=True)
    }

    def get_expected_row(row):
        row_shingles = shingles_by_row.get(row, frozenset())
        n_links = sum(
            meets_jaccard_threshold(row_shingles, shingles, 80)
            for other, shingles in shingles_by_row.items()
            if other != row
        )
        return (
            row[0],
            len(get_shingles(row[1])),
            n_links,
            min_id_by_set.get(row_shingles, row[0]),
        )

    docs = documents(spark, rows)
    result = find_near_duplicate_links(
        docs, block_bytes=40_000, limit=RegionLimit(sets=24)
    )
    assert collect_multiset(result.documents) == Counter(map(get_expected_row, rows))
    similar_pairs = [
        pair
        for pair in combinations(min_id_by_set, 2)
        if meets_jaccard_threshold(*pair, 80)
    ]
    assert collect_multiset(result.pairs) == Counter(
        tuple(sorted(map(min_id_by_set.get, pair))) for pair in similar_pairs
    )


def test_jaccard_threshold_is_inclusive(spark):
    tokens = [f"w{n}" for n in range(14)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:12])),
        (3, " ".join(tokens[3:])),
    ]
    assert collect_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == Counter([(1, 10, 1), (2, 8, 1), (3, 7, 3)])


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (5, None),
        (None, text),
    ]
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_multiset(deduplicated_df, "doc_id", "note") == Counter(
        [(3, "extra"), (5, "extra"), (None, "extra")]
    )


def test_grouping_preserves_row_counts_on_skewed_input(spark):
    text = generate_text(1, 200)
    rows = [(n, generate_text(n, 30)) for n in range(10, 70)] + [
        (2, apply_random_edits(text, 1, 1))
    ]
    rows += [(5, text)] * 60 + [(None, text)] * 30 + [(None, None)] * 30
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_bytes=9_000)
    assert collect_multiset(groups_df) == reference_jaccard_clusters(rows)


def test_duplicate_rows_are_reduced_before_shuffle_and_unique_rows_skip_window(
    spark, as_if_large
):
    unique_result_df = remove_near_duplicates(documents(spark, [(1, "a"), (2, "b")]))
    repeated_result_df = remove_near_duplicates(
        documents(spark, [(1, "a")] * 9 + [(2, "b")])
    )
    assert (
        collect_multiset(unique_result_df)
        == collect_multiset(repeated_result_df)
        == Counter([(1, "a"), (2, "b")])
    )
    assert "Window" not in get_physical_plan(unique_result_df)
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(repeated_result_df)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([50, 70, 80, 90]), st.integers(1, 30))
def test_recursive_join_yields_same_components_as_all_pairs_comparison(
    seed, percent, n_clusters
):
    rng = random.Random(seed)
    centres = [rng.sample(range(120), 24) for _ in range(n_clusters)]
    shingle_sets = [
        {*rng.sample(rng.choice(centres), rng.randint(17, 24)), rng.randrange(120)}
        for _ in range(150)
    ]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    actual_pairs = voronoi.join_region(arrays, np.arange(150), percent)
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    ]
    assert find_connected_components(
        range(150), actual_pairs
    ) == find_connected_components(range(150), expected_pairs)
