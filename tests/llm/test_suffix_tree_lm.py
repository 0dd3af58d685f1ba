import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlprep.llm import bloom, entry_lookup, suffix_tree_lm
from crawlprep.llm.arrays import argsort_hashes
from crawlprep.llm.suffix_tree_lm import fit_suffix_tree, score_with_suffix_tree
from crawlprep.operators.joins import byte_size
from crawlprep.storage.workspace import Workspace
from tests.helpers import collect_dicts
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

START, END = " start", " end"


def patterned(seed: int) -> str:
    """Generate synthetic text in which the word after ``b`` depends on the word before ``b``."""
    phrases = ["a b c", "d b e", "F", "g h i j", generate_text(seed, 1, 40)]
    return " ".join(random.Random(seed).choices(phrases, k=9))


class ReferenceModel:
    """Pure-Python reference for the suffix tree language model, using dicts keyed by n-gram."""

    def __init__(self, texts, min_count=5, depth=3, min_gain=3.0, discount=0.75):
        sequences = [(START, *words(text), END) for text in texts]
        self.tokens = Counter(token for sequence in sequences for token in sequence[1:])
        self.total = self.tokens.total() + len(self.tokens) + 1
        self.depth, self.states = depth, {}
        ngram_counts = Counter(
            sequence[i : i + n]
            for sequence in sequences
            for n in range(1, depth + 2)
            for i in range(len(sequence) - n + 1)
        )
        successors = {}
        for ngram, count in ngram_counts.items():
            if len(ngram) > 1 and count >= min_count:
                discounted_prob = (count - discount) / ngram_counts[ngram[:-1]]
                successors.setdefault(ngram[:-1], {})[ngram[-1]] = discounted_prob
        for context, probs in sorted(successors.items(), key=lambda item: len(item[0])):
            lower_order_probs = {
                token: self.chance(context[1:], token) for token in probs
            }
            remaining_mass = 1 - sum(probs.values())
            backoff_weight = remaining_mass / (1 - sum(lower_order_probs.values()))
            divergence = sum(
                p * math.log(p / lower_order_probs[token]) for token, p in probs.items()
            )
            if ngram_counts[context] * (
                divergence + remaining_mass * math.log(backoff_weight)
            ) > min_gain * len(probs):
                self.states[context] = probs, backoff_weight

    def chance(self, context, token):
        if not context:
            return (self.tokens[token] + 1) / self.total
        probs, backoff_weight = self.states.get(context, ({}, 1))
        return probs.get(token) or backoff_weight * self.chance(context[1:], token)

    def score(self, text, depth):
        sequence = (START, *words(text), END)
        return sum(
            math.log10(self.chance(sequence[max(0, i - depth) : i], sequence[i]))
            for i in range(1, len(sequence))
        )


@pytest.fixture(scope="module")
def training():
    return [(n, patterned(n)) for n in range(300)] + make_edge_case_rows()


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_suffix_tree(documents(spark, training))


def test_scores_match_reference_model_on_edge_cases(spark, training, model):
    reference = ReferenceModel([text for _, text in training])
    assert model.train_tokens == reference.tokens.total()
    assert any(len(context) > 1 for context in reference.states)
    for context in [*reference.states, ()]:
        probs = [
            reference.chance(context, token) for token in [*reference.tokens, "unseen"]
        ]
        assert sum(probs) == pytest.approx(1)

    rows = [
        (n, patterned(n) + " unseen") for n in range(290, 320)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "n_tokens")
    scored_rows = collect_dicts(
        score_with_suffix_tree(docs_df.withColumn("original", docs_df.text), model)
    )
    assert Counter((row["doc_id"], row["original"]) for row in scored_rows) == Counter(
        rows
    )
    for row in scored_rows:
        tokens = [*words(row["original"]), END]
        assert (row["n_tokens"], row["_row"]) == (len(tokens), "extra")
        assert row["n_known"] == sum(token in reference.tokens for token in tokens)
        assert row["base_score"] == pytest.approx(
            reference.score(row["original"], 0), rel=1e-9
        )
        assert row["score"] == pytest.approx(
            reference.score(row["original"], 3), rel=1e-9
        )


def test_context_improves_score_on_held_out_text_but_not_reversed_text(spark, model):
    text = " ".join(map(patterned, range(1_000, 1_010)))
    rows = [(1, text), (2, " ".join(reversed(text.split())))]
    scored_rows = collect_dicts(score_with_suffix_tree(documents(spark, rows), model))
    gain = {row["doc_id"]: row["score"] - row["base_score"] for row in scored_rows}
    assert gain[1] > 100 and gain[2] < 0


def test_phrase_at_min_count_is_retained_in_large_corpus(spark):
    filler_df = spark.range(120, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("x "), 100_000)
    )
    phrase_df = documents(spark, [(1, "lantern harbour")])
    model = fit_suffix_tree(
        documents(spark, [(1, "lantern harbour")] * 5).union(filler_df)
    )
    (row,) = collect_dicts(score_with_suffix_tree(phrase_df, model))
    assert row["score"] == pytest.approx(
        math.log10(4.25 / 125 * (4.25 / 5) ** 2), rel=1e-9
    )


def test_join_lookup_multiple_passes_and_saturated_bloom_filters_preserve_scores(
    spark, training, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_tree_lm, "BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(suffix_tree_lm, "_waves", lambda *_: 2)
    monkeypatch.setattr(bloom, "FILTER_WORDS", 2)
    reference = ReferenceModel([text for _, text in training])
    texts = [patterned(n) + " unseen" for n in range(290, 320)] + [None, "g"]
    model = fit_suffix_tree(documents(spark, training))
    scored_rows = collect_dicts(
        score_with_suffix_tree(documents(spark, list(enumerate(texts))), model)
    )
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        text = texts[row["doc_id"]]
        assert row["n_known"] == sum(
            token in reference.tokens for token in [*words(text), END]
        )
        assert row["base_score"] == pytest.approx(reference.score(text, 0), rel=1e-9)
        assert row["score"] == pytest.approx(reference.score(text, 3), rel=1e-9)


def test_fit_and_score_handle_empty_input(spark, model):
    assert score_with_suffix_tree(documents(spark, []), model).count() == 0
    empty_model = fit_suffix_tree(documents(spark, []))
    (row,) = collect_dicts(
        score_with_suffix_tree(documents(spark, [(1, "a b")]), empty_model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_unbounded_tree_grows_until_level_is_fully_pruned(spark):
    phrases = ["p a b c x", "q a b c y", "d b c z", "e c w"]
    texts = [" ".join(random.Random(n).choices(phrases, k=6)) for n in range(200)]
    model = fit_suffix_tree(documents(spark, list(enumerate(texts))), max_context=None)
    reference = ReferenceModel(texts, depth=model.depth)
    assert max(map(len, reference.states)) == model.depth - 1 >= 4
    (row,) = collect_dicts(
        score_with_suffix_tree(documents(spark, [(1, texts[0])]), model)
    )
    assert row["score"] == pytest.approx(
        reference.score(texts[0], model.depth), rel=1e-9
    )


def test_scoring_does_not_explode_lookup_keys(spark, training, model, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "BROADCAST_ENTRIES", 10)
    monkeypatch.setattr(entry_lookup, "BLOCK_KEYS", 200)
    query_plans, original_save = [], Workspace.save

    def save_and_record_plan(workspace, df, name=None):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_save(workspace, df, name)

    monkeypatch.setattr(Workspace, "save", save_and_record_plan)
    texts = [patterned(n) + " unseen" for n in range(280, 320)] + [
        None,
        "g h i j " * 500,
    ]
    scored_rows = collect_dicts(
        score_with_suffix_tree(documents(spark, list(enumerate(texts))), model)
    )
    assert query_plans and not any("explode" in plan for plan in query_plans)
    reference = ReferenceModel([text for _, text in training])
    assert {row["doc_id"]: row["score"] for row in scored_rows} == pytest.approx(
        {n: reference.score(text, 3) for n, text in enumerate(texts)}, rel=1e-9
    )


def test_scoring_intermediate_storage_does_not_grow_with_text_length(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(suffix_tree_lm, "BROADCAST_ENTRIES", 10)
    sizes, original_save = [], Workspace.save

    def save_and_record_size(workspace, df, name=None):
        saved_df = original_save(workspace, df, name)
        sizes.append(saved_df.agg(byte_size(saved_df)).first()[0])
        return saved_df

    monkeypatch.setattr(Workspace, "save", save_and_record_size)
    texts = [generate_text(n % 4, 3_000) for n in range(6)]
    scored_rows = collect_dicts(
        score_with_suffix_tree(documents(spark, list(enumerate(texts))), model)
    )
    assert max(sizes) < 200 * len(texts)
    reference = ReferenceModel([text for _, text in training])
    assert sorted((row["doc_id"], row["score"]) for row in scored_rows) == [
        (n, pytest.approx(reference.score(text, 3), rel=1e-9))
        for n, text in enumerate(texts)
    ]


def test_counting_shuffles_each_context_in_one_run_unless_skewed(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "parts_for", lambda *_: 8)
    shuffle_inputs = []
    original_map_groups = suffix_tree_lm.map_groups

    def spy_map_groups(partial_counts_df, *args):
        shuffle_inputs.append(collect_dicts(partial_counts_df))
        return original_map_groups(partial_counts_df, *args)

    monkeypatch.setattr(suffix_tree_lm, "map_groups", spy_map_groups)
    text = " ".join(f"the a{n % 100} b{n % 101}" for n in range(70_000))
    fit_suffix_tree(documents(spark, [(1, text)]), max_context=1)
    context_arrays = (
        np.frombuffer(row["context"], np.int64) for row in shuffle_inputs[-1]
    )
    run_counts = Counter(
        context for contexts in context_arrays for context, _ in groupby(contexts)
    )
    # The 201 numbered words have one run each; the hot key "the" has one run per bucket.
    assert Counter(run_counts.values()) == {1: 201, 8: 1}


def test_pass_count_reserves_scratch_space_for_stored_entries():
    num_tokens, scratch_bytes = 10**9, 12 * 10**9
    pass_counts = [
        suffix_tree_lm._waves(scratch_bytes, num_tokens, n)
        for n in (0, num_tokens // 8, num_tokens)
    ]
    assert pass_counts == [2, 4, 8]


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize("bits", [4, 20, 64])
def test_argsort_hashes_matches_stable_sort_when_high_bits_collide(size, bits):
    hashes = np.random.default_rng(size).integers(2**bits, size=size, dtype=np.uint64)
    assert (argsort_hashes(hashes) == np.argsort(hashes, kind="stable")).all()
