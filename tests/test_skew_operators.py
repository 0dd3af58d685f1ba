"""Test skew-resistant window, join and graph operators against brute-force references."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlprep.operators import joins
from crawlprep.operators.graphs import connected_components, follow_chains
from crawlprep.operators.ordered import (
    running_max,
    running_min,
    scan_groups,
    total,
    with_recent_values,
)
from crawlprep.operators.sampling import sample_per_group
from tests.helpers import collect_multiset, create_df, get_physical_plan, collect_tuples


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def series():
    """Return skewed rows with a hot key, a null key and a long tail; values are mostly null."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{rng.randrange(20)}" for _ in range(60)]
    values = [rng.randrange(100) if rng.random() < 0.1 else None for _ in keys]
    return list(zip(keys, range(len(keys)), values))


def get_max_partition_fraction(df) -> float:
    partition_counts = Counter(
        row[-1] for row in collect_tuples(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_scan_groups_matches_brute_force(spark, either_size, series):
    scanned_df = scan_groups(
        create_df(spark, series, "k string, t int, v int"),
        ["k"],
        ["t"],
        earlier={"sum": total("v"), "max": running_max("v")},
        later={"min": running_min("v")},
    )

    def compute_expected_row(key, time, value):
        non_null = [(t, v) for k, t, v in series if k == key and v is not None]
        preceding = [v for t, v in non_null if t < time]
        following = [v for t, v in non_null if t > time]
        return (
            key,
            time,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert collect_multiset(scanned_df) == Counter(
        compute_expected_row(*row) for row in series
    )


def test_scan_groups_handles_empty_input(spark, either_size):
    empty_df = create_df(spark, [], "k string, t int")
    assert scan_groups(empty_df, ["k"], ["t"], earlier={"n": total("t")}).count() == 0


def test_scan_groups_balances_hot_key_across_partitions(spark, as_if_large):
    hot_key_df = spark.range(7_000).select(F.lit("hot").alias("k"), "id")
    scanned_df = scan_groups(hot_key_df, ["k"], ["id"], earlier={"n": total(F.lit(1))})
    assert scanned_df.filter("n <> id").count() == 0
    assert get_max_partition_fraction(scanned_df) < 0.25


@pytest.mark.parametrize("block_rows", [3, 7, 1_000])
def test_recent_values_span_block_boundaries(spark, as_if_large, series, block_rows):
    df = create_df(spark, series, "k string, t int, v int")
    recent_df = with_recent_values(df, ["k"], ["t"], "t", 3, "recent", block_rows)
    assert collect_multiset(recent_df, "t", "recent") == {
        (time, tuple([t for k, t, _ in series if k == key and t < time][-3:])): 1
        for key, time, _ in series
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, either_size, series, how):
    df = create_df(spark, series * 2, "k string, t int, v int").repartition(5)
    lookup_df = create_df(
        spark, [("hot", 1), ("k3", 2), ("unused", 3), (None, 4)], "k string, w int"
    )
    assert collect_multiset(
        joins.lookup_join(df, lookup_df, "k", how)
    ) == collect_multiset(df.join(lookup_df, "k", how))


@pytest.mark.parametrize("hot", ["hot", None])
def test_lookup_join_balances_duplicate_rows_across_partitions(spark, as_if_large, hot):
    duplicates_df = spark.range(6_400, numPartitions=64).select(
        F.lit(hot).cast("string").alias("k")
    )
    lookup_df = create_df(spark, [("hot", 1)], "k string, w int")
    assert (
        get_max_partition_fraction(joins.lookup_join(duplicates_df, lookup_df, "k"))
        < 0.33
    )


def test_lookup_join_broadcasts_by_byte_size_not_row_count(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    df = create_df(spark, [("a",)], "k string")
    for width, is_salted in ((10, False), (2_000, True)):
        lookup_df = create_df(spark, [("a", "x" * width)], "k string, w string")
        assert (
            "_salt" in get_physical_plan(joins.lookup_join(df, lookup_df, "k"))
        ) is is_salted


def test_follow_chains_matches_sequential_traversal(spark, either_size, workspace):
    rng = random.Random(2)
    links = {f"n{i}": f"n{rng.randrange(70)}" for i in range(60)}
    links |= {f"long{i}": f"long{i + 1}" for i in range(40)}
    links |= {"self": "self", "ping": "pong", "pong": "ping", "into": "ping"}

    def traverse_chain(node):
        target, hops = links[node], 1
        while target in links and hops <= len(links):
            target, hops = links[target], hops + 1
        return (node, None, None) if target in links else (node, target, hops)

    links_df = create_df(spark, list(links.items()), "node string, target string")
    assert collect_multiset(follow_chains(links_df, workspace)) == Counter(
        map(traverse_chain, links)
    )


def test_connected_components_match_label_propagation(spark, either_size, workspace):
    rng = random.Random(3)
    path = rng.sample(range(100, 200), 100)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    edges += [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(300, 330)],
        (500, 500),
    ]

    labels = {node: node for src, dst in edges if src != dst for node in (src, dst)}
    for _ in labels:
        for src, dst in edges:
            if src != dst:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(
        create_df(spark, edges, "a int, b int"), workspace
    )
    assert collect_multiset(components_df) == Counter(labels.items())


def test_graph_operators_handle_empty_input(spark, workspace):
    empty_df = create_df(spark, [], "node string, target string")
    assert follow_chains(empty_df, workspace).count() == 0
    assert connected_components(empty_df, workspace).count() == 0


def test_sample_sizes_are_exact_regardless_of_partitioning(spark):
    rows = (
        [("big", i) for i in range(200)]
        + [("copies", None)] * 50
        + [(None, 1), (None, 1)]
    )
    population_df = create_df(spark, rows, "g string, v int")
    sample_df = sample_per_group(population_df, "g", 5, seed=1)
    assert collect_multiset(sample_df, "g", "group_rows") == {
        ("big", 200): 5,
        ("copies", 50): 5,
        (None, 2): 2,
    }
    assert collect_multiset(sample_df, "sample_no") == {1: 3, 2: 3, 3: 2, 4: 2, 5: 2}
    assert not collect_multiset(sample_df, "g", "v") - Counter(rows)
    assert collect_multiset(
        sample_per_group(population_df.repartition(9), "g", 5, seed=1)
    ) == collect_multiset(sample_df)
    assert collect_multiset(
        sample_per_group(population_df, "g", 5, seed=2)
    ) != collect_multiset(sample_df)


def test_duplicates_are_sampled_as_separate_rows(spark):
    num_groups = 3_000
    members = F.explode(F.lit(["copy"] * 3 + ["x", "y", "z"]))
    population_df = spark.range(num_groups).select("id", members.alias("v"))
    sample_df = sample_per_group(population_df, "id", 2, seed=1)
    duplicate_histogram = collect_multiset(
        sample_df.groupBy("id").agg(F.count_if(F.col("v") == "copy").alias("n")), "n"
    )
    # Hypergeometric probabilities: sample 2 of 6 rows without replacement, where 3 are duplicates.
    for count, probability in ((0, 0.2), (1, 0.6), (2, 0.2)):
        assert duplicate_histogram[count] / num_groups == pytest.approx(
            probability, abs=0.04
        )


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_semi_and_anti_joins_are_exact_for_any_filter_size(
    spark, either_size, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    values = [*range(200), *[6] * 50, None]
    df = create_df(spark, [(value,) for value in values], "k long")
    keys_df = create_df(
        spark, [(key,) for key in [*range(0, 300, 3), 6, None]], "k int"
    )
    assert collect_multiset(joins.semi_join(df, keys_df)) == Counter(
        k for k in values[:-1] if k % 3 == 0
    )
    assert collect_multiset(joins.anti_join(df, keys_df)) == Counter(
        k for k in values if k is None or k % 3
    )
    assert collect_multiset(
        joins.semi_join(df, keys_df, exact=False)
    ) >= collect_multiset(joins.semi_join(df, keys_df))
