"""Test that quotient filter counts are exact and collocations match a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlprep.llm import bloom, phrase_counts
from crawlprep.llm.collocations import dice_score, mine_collocations
from crawlprep.llm.phrase_counts import SizingConfig
from crawlprep.llm.quotient_filter import (
    Entries,
    KeyLayout,
    QuotientFilter,
    cut,
    merge_filters,
)
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_collocations(rows, min_count=30, top=2_000) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            tokens = words(segment, r"[^\x20\x09]+")
            ngrams = (
                tuple(tokens[start : start + n])
                for n in range(1, 5)
                for start in range(len(tokens) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    results = []
    for lang, freq in counts_by_lang.items():
        n_tokens = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        candidates = {
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        subphrases = (
            (ngram, ngram[i:j])
            for ngram in candidates
            for i, j in combinations(range(5), 2)
        )
        subsumed = {
            part
            for ngram, part in subphrases
            if part != ngram and 100 * freq[ngram] >= 80 * freq[part]
        }
        scored = []
        for ngram in candidates - subsumed:
            ngram_count, splits = freq[ngram], (
                (k, freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * ngram_count // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(ngram), ngram_count, left_count, right_count, n_tokens, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(results)


@pytest.mark.parametrize(
    "length, id_bits", [(2, 3), (2, 32), (3, 17), (3, 22), (4, 16), (4, 32)]
)
def test_filters_round_trip_ngram_counts_through_partition_and_merge(length, id_bits):
    rng = random.Random(id_bits)
    layout = KeyLayout(length, id_bits)
    ids = [0, 2**id_bits - 1, *(rng.getrandbits(id_bits) for _ in range(7))]
    expected = Counter()
    filters_by_prefix = defaultdict(list)
    for size in (0, 1, 300, 3_000):
        ngrams = [tuple(rng.choices(ids, k=length)) for _ in range(size)]
        counts = rng.choices([1, 1, 1, 2, 256, 257, 2**32 + 1, 2**45], k=size)
        for ngram, count in zip(ngrams, counts):
            expected[ngram] += count
        keys = layout.permute(np.array(ngrams, np.int64).reshape(-1, length).T)
        entries = Entries.summed(*keys, np.array(counts, np.int64))
        for prefix, partition in cut(entries, layout.head_bits, layout.tail_bits, 2):
            filters_by_prefix[prefix].append(
                QuotientFilter.from_bytes(partition.to_bytes())
            )

    actual = []
    for prefix, filters in filters_by_prefix.items():
        heads, tails, counts = merge_filters(filters)
        ngrams = layout.restore(
            heads | np.uint64(prefix << layout.head_bits - 2), tails
        )
        actual += zip(zip(*(column.tolist() for column in ngrams)), counts.tolist())
    assert sorted(actual) == sorted(expected.items())


def test_keys_differing_only_in_tail_bits_are_counted_separately():
    heads, tails = np.array([[5, 5, 5, 1], [2, 1, 2, 2]], np.uint64)
    entries = QuotientFilter.of(
        Entries.summed(heads, tails, np.ones(4, np.int64)), 8, 2
    ).entries()
    assert list(zip(*entries)) == [(1, 2, 1), (5, 1, 1), (5, 2, 2)]


def test_sequential_ids_partition_evenly_and_serialize_smaller_than_raw_keys():
    layout, ids = KeyLayout(2, 20), np.arange(60_000)
    keys = layout.permute([ids // 9_000, ids])
    entries = Entries.summed(*keys, np.ones(60_000, np.int64))
    partitions = [partition for _, partition in cut(entries, 40, 0, 2)]
    assert all(
        14_500 < len(partition.entries().counts) < 15_500 for partition in partitions
    )
    assert sum(len(partition.to_bytes()) for partition in partitions) < 0.8 * 5 * 60_000


def make_synthetic_corpus() -> list[tuple]:
    rng = random.Random(2)
    vocabulary = [
        "new",
        "New",
        "york",
        *"Éé～😀",
        "a\x1cb",
        "x\0",
        "big big",
        "of the and",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    texts = (
        "".join(
            rng.choice(separators) + rng.choice(vocabulary)
            for _ in range(rng.randrange(40))
        )[1:]
        for _ in range(300)
    )
    rows = [(rng.choice([None, "und", "en", "en", "", "e n"]), text) for text in texts]
    long_texts = [("xx", text) for _, text in make_edge_case_rows()] + [
        ("yy", generate_text(3, 30_000, 9))
    ]
    return rows + long_texts + [("en", "the very same five words. ～ ～, 😀 😀")] * 150


@pytest.mark.parametrize("is_large", [False, True])
def test_collocations_match_brute_force(spark, request, monkeypatch, is_large):
    sizing = SizingConfig()
    rows = make_synthetic_corpus()
    if is_large:
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("configure")(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
        )
        monkeypatch.setattr(phrase_counts, "_MIN_ID_BITS", 27)
        monkeypatch.setattr(bloom, "FILTER_WORDS", 2)
        sizing = SizingConfig(block_bytes=5_000, shard_words=5_000, cut_bits=2)
    docs = with_conflicting_columns(
        create_df(spark, rows, "lang string, text string"), "phrase", "rank", "word"
    )
    result_df = mine_collocations(
        docs.repartition(3), min_count=3, top=150, sizing=sizing
    )
    assert sorted(collect_tuples(result_df)) == reference_collocations(
        rows, min_count=3, top=150
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " . "), ("de", "one rare phrase")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        mine_collocations(create_df(spark, rows, "lang string, text string")).count()
        == 0
    )


def test_dice_score_is_exact_beyond_64_bits(spark):
    ngram_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 2
    score = dice_score(*map(F.lit, (ngram_count, left_count, right_count)))
    assert collect_tuples(spark.range(1).select(score)) == [
        (2_000_000 * ngram_count // (left_count + right_count),)
    ]
