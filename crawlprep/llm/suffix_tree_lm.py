"""Language-model scoring with a word-level probabilistic suffix tree (Ron et al., 1996).

The root is a unigram model with add-one smoothing. Each level adds one word of context and is
built from n-gram counts over the whole training corpus. A context is kept as a state only if its
next-token distribution diverges enough from that of its longest retained suffix. A state discounts
the counts of its frequent successors and backs off to that suffix with the remaining mass, so every
distribution sums to one and no token has zero probability.

The vocabulary and the levels are unbounded, so they all stay in DataFrames. A state's
log-probability adjustment relative to its suffix is stored as the lift of an n-gram, and a text's
score is its unigram score plus the lifts of all its n-grams. The most frequent n-grams are
broadcast and the rest are joined in packed blocks. Bloom filters drop most n-grams that cannot be
in the tree before they are shuffled.

Larger corpora have more frequent n-grams, which makes the filters less selective. A step is
therefore split into sequential waves if, together with the tables stored so far, it could need
more scratch space than the input texts occupy.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions import unique_column_names
from crawlprep.llm.arrays import (
    argsort_hashes,
    hash_bucket,
    mix64,
    offsets_of,
    segment_ids,
    run_starts,
    value_counts,
)
from crawlprep.llm.batches import binary_column, chunk_slices, map_batches, map_groups
from crawlprep.llm.bloom import build_bloom_filter, might_contain
from crawlprep.llm.columns import text_bytes
from crawlprep.llm.entry_lookup import TEXT_SUMS_DTYPE, entry_sums
from crawlprep.llm.packing import gather, parts_for, scatter
from crawlprep.llm.words import hash_words
from crawlprep.operators.joins import lookup_join
from crawlprep.storage.workspace import Workspace

# Sentinel hashes for the end and start of a text. END counts as a token; START does not.
END, START = 0, 1
# Maximum number of broadcast entries (13 MB). Affects the lookup strategy, never the scores.
BROADCAST_ENTRIES = 2**19

_BUCKET_BYTES = 8 * 2**20
_BUFFERED_KEYS = 2**20
_CHUNK_BYTES = 2**20
# Successors of a context above this count are spread over all buckets to avoid skew.
_HOT_CONTEXT_THRESHOLD = 2**16
# In order: scratch bytes budgeted per counted n-gram and per looked-up n-gram (both after partial
# aggregation and compression), text bytes per token, and the scratch size below which a step is
# not worth splitting into waves.
_COUNTED_BYTES = 10
_LOOKED_UP_BYTES = 36
_TOKEN_BYTES = 6
_SMALLEST_WAVE = 2**27
# Size of a stored entry: key, count and lift.
_ENTRY_BYTES = 24


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    ``entries`` is a materialized table of all training tokens and all n-grams that have a lift.
    Its columns are ``key`` (hash), ``count``, ``is_token`` and ``lift``, the log10 of the factor
    by which each occurrence scales a text's probability. ``depth`` is the maximum context length.
    """

    entries: DataFrame
    train_tokens: int
    distinct_tokens: int
    depth: int


class _BroadcastEntries(NamedTuple):
    """Column arrays of the most frequent entries, plus a Bloom filter of all non-token entries."""

    keys: np.ndarray
    counts: np.ndarray
    is_token: np.ndarray
    lifts: np.ndarray
    sequences: np.ndarray


def _waves(scratch_bytes: int, tokens: int, stored_entries: int) -> int:
    """Return the number of waves needed to stay within the scratch budget.

    A wave's budget is the corpus size minus the stored entries, but at least a quarter of the
    corpus size and at least ``_SMALLEST_WAVE``.
    """
    corpus_bytes = _TOKEN_BYTES * tokens
    budget = max(
        corpus_bytes - _ENTRY_BYTES * stored_entries, corpus_bytes // 4, _SMALLEST_WAVE
    )
    return max(1, math.ceil(scratch_bytes / budget))


def _hash_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with START and END around each text, and the length per text."""
    hashes, offsets = hash_words(texts)
    boundaries = np.repeat(offsets, 2)[1:-1]
    sentinels = np.tile([START, END], len(texts))
    return np.insert(hashes.view(np.int64), boundaries, sentinels), np.diff(offsets) + 2


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash an n-gram from the hashes of its first n-1 words and its last n-1 words."""
    return mix64(
        context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    )


def _iter_ngram_keys(
    texts: pa.Array, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram keys in text order, and their text indices, for n from 1 to ``max_n``."""
    keys, lengths = _hash_symbols(texts)
    text_ids = segment_ids(lengths)
    yield keys, text_ids
    for _ in range(max_n - 1):
        same_text = text_ids[:-1] == text_ids[1:]
        keys = _key(keys[:-1], keys[1:]).view(np.int64)[same_text]
        text_ids = text_ids[1:][same_text]
        yield keys, text_ids


def _count_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts = value_counts(_hash_symbols(texts)[0])
    return np.zeros_like(hashes), hashes, counts


def _count_extensions(
    texts: pa.Array, depth: int, frequent: Broadcast, wave: int, waves: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return this wave's ``depth + 1``-grams whose context and suffix may both be frequent."""
    *_, (keys, text_ids) = _iter_ngram_keys(texts, depth)
    maybe_frequent = might_contain(frequent.value, keys)
    starts = np.flatnonzero(
        maybe_frequent[:-1] & maybe_frequent[1:] & (text_ids[:-1] == text_ids[1:])
    )
    starts = starts[(keys[starts] ^ keys[starts + 1]) % waves == wave]
    return keys[starts], keys[starts + 1], np.ones(len(starts), np.int64)


def _sum_ngram_counts(
    context: np.ndarray, suffix: np.ndarray, counts: np.ndarray, min_count: int = 1
) -> tuple:
    """Return the key, context, suffix and total of n-grams reaching ``min_count``, in key order."""
    keys = _key(context, suffix)
    order = argsort_hashes(keys)
    keys = keys[order]
    starts = run_starts(keys)
    totals = np.diff(offsets_of(counts[order])[np.append(starts, len(keys))])
    frequent_idx = np.flatnonzero(totals >= min_count)
    starts = starts[frequent_idx]
    first_idx = order[starts]
    return keys[starts], context[first_idx], suffix[first_idx], totals[frequent_idx]


def _pack_partial_counts(
    buffer: list[tuple], buckets: int, hot_filter: np.ndarray | None
) -> pa.Table:
    """Aggregate buffered (context, suffix, counts) arrays into one packed row per bucket.

    N-grams are partitioned and sorted by context, so a compressed shuffle stores each context
    once. They are partitioned by n-gram key instead if their context is in the Bloom filter
    ``hot_filter``, or if no filter is given.
    """
    keys, context, suffix, counts = _sum_ngram_counts(
        *map(np.concatenate, zip(*buffer))
    )
    columns = {"context": context, "suffix": suffix, "counts": counts.astype(np.uint32)}
    if hot_filter is not None:
        order = argsort_hashes(context.view(np.uint64))
        keys = np.where(
            might_contain(hot_filter, context), keys, context.view(np.uint64)
        )[order]
        columns = {name: values[order] for name, values in columns.items()}
    return scatter(hash_bucket(keys, buckets), **columns)


def _aggregate_counts(
    texts: DataFrame,
    count: Callable,
    buckets: int,
    min_count: int = 1,
    hot_filter: Broadcast | None = None,
) -> DataFrame:
    """Sum the n-gram counts that ``count`` returns for each chunk, with map-side aggregation."""

    def flush(buffer: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        packed = _pack_partial_counts(
            buffer, buckets, hot_filter.value if hot_filter else None
        )
        buffer.clear()
        return packed.to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                buffer.append(count(batch["text"][chunk]))
                if sum(len(counts) for *_, counts in buffer) > _BUFFERED_KEYS:
                    yield from flush(buffer)
        if buffer:
            yield from flush(buffer)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        key_parts = (gather(bucket, name, np.int64) for name in ("context", "suffix"))
        keys, context, suffix, counts = _sum_ngram_counts(
            *key_parts, gather(bucket, "counts", np.uint32), min_count
        )
        columns = {"key": keys.view(np.int64), "context": context, "suffix": suffix}
        return pa.table({**columns, "count": counts})

    partial_counts = map_batches(
        texts, count_partition, "to int, context binary, suffix binary, counts binary"
    )
    return map_groups(
        partial_counts,
        "to",
        merge_counts,
        "key long, context long, suffix long, count long",
    )


def _build_next_level(
    prev_level: DataFrame,
    prev_level_size: int,
    ngram_counts: DataFrame,
    discount: float,
    min_gain: float,
    scratch: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Test each context against its suffix and return the next level and the retained states.

    The test statistic is the context's count times the Kullback-Leibler divergence. A level holds
    the conditional ``probability`` of each n-gram's last word. A state's lift is its log10 back-off
    weight. A successor's lift is its adjustment on top of that weight, or null if its context is
    not a state.
    """
    suffixes = prev_level.select(
        F.col("key").alias("suffix"), F.col("probability").alias("inherited")
    )
    ngrams = lookup_join(
        ngram_counts, suffixes, "suffix", "inner", 32 * prev_level_size
    )
    ngrams = scratch.save(ngrams.drop("suffix"))

    discounted = F.col("count") - discount
    suffix_prob = F.col("inherited")
    context_count = F.col("seen")
    context_stats = ngrams.groupBy("context").agg(
        F.count("*").alias("successors"),
        F.sum(discounted).alias("kept"),
        F.sum(suffix_prob).alias("inherited"),
        F.sum(discounted * F.log(discounted / suffix_prob)).alias("logs"),
    )
    leftover_mass = 1 - F.col("kept") / context_count
    back_off = leftover_mass / (1 - suffix_prob)
    gain = (
        F.col("logs")
        - F.col("kept") * F.log(context_count)
        + context_count * leftover_mass * F.log(back_off)
    )
    prev_counts = prev_level.select(
        F.col("key").alias("context"), F.col("count").alias("seen")
    )
    states = scratch.save(
        context_stats.join(prev_counts, "context")
        .where(gain > min_gain * F.col("successors"))
        .select("context", "seen", back_off.alias("back_off"))
    )
    level = lookup_join(
        ngrams, states, "context", lookup_bytes=48 * states.count()
    ).select(
        "key",
        "count",
        F.coalesce(discounted / context_count, suffix_prob).alias("probability"),
        F.log10(discounted / context_count / suffix_prob / F.col("back_off")).alias(
            "lift"
        ),
    )
    level = scratch.save(level)
    scratch.discard(ngrams)
    return level, states.select(
        F.col("context").alias("key"),
        context_count.alias("count"),
        F.log10("back_off").alias("lift"),
    )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_context: int | None = 3,
    min_count: int = 5,
    min_gain: float = 3.0,
    discount: float = 0.75,
) -> SuffixTreeModel:
    """Fit a model on the ``text`` column of ``docs``, including duplicate rows.

    Texts are split on ASCII whitespace and A-Z is lowercased. Every text, even a null or empty one,
    gets one end token. An n-gram enters the tree if it occurs at least ``min_count`` times,
    regardless of corpus size. A context of up to ``max_context`` words becomes a state if it gains
    more than ``min_gain`` nats per successor that it adds to the model. If ``max_context`` is None,
    the tree grows until a level retains no states; each level rescans the corpus. Texts are never
    truncated, and empty input produces a model with no entries.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    buckets = parts_for(texts, _BUCKET_BYTES)
    with Workspace(spark, "levels") as scratch:
        symbols = _aggregate_counts(texts, _count_tokens, buckets)
        symbols = scratch.save(symbols.select(F.col("suffix").alias("key"), "count"))
        vocabulary = symbols.where(F.col("key") != START)
        n_tokens, vocab_size = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()

        unigram_prob = (F.col("count") + 1) / (n_tokens + vocab_size + 1)
        level = symbols.where(F.col("count") >= min_count).withColumn(
            "probability", unigram_prob
        )
        entries, depth = [
            vocabulary.withColumns({"lift": F.lit(0.0), "is_token": F.lit(True)})
        ], 0
        n_stored = vocab_size
        while depth != max_context:
            level_size, occurrences = level.agg(F.count("*"), F.sum("count")).first()
            if not level_size:
                break
            depth += 1
            frequent_filter = spark.sparkContext.broadcast(
                build_bloom_filter(level, level_size)
            )
            hot_contexts = level.where(F.col("count") > _HOT_CONTEXT_THRESHOLD)
            hot_filter = spark.sparkContext.broadcast(
                build_bloom_filter(hot_contexts, occurrences // _HOT_CONTEXT_THRESHOLD)
            )
            n_stored += level_size
            waves = _waves(_COUNTED_BYTES * occurrences, n_tokens, n_stored)
            count_fn = partial(
                _count_extensions, depth=depth, frequent=frequent_filter, waves=waves
            )
            wave_dfs = [
                scratch.save(
                    _aggregate_counts(
                        texts,
                        partial(count_fn, wave=wave),
                        buckets,
                        min_count,
                        hot_filter,
                    )
                )
                for wave in range(waves)
            ]
            frequent_filter.destroy()
            hot_filter.destroy()
            ngram_counts = reduce(DataFrame.union, wave_dfs)
            level, states = _build_next_level(
                level, level_size, ngram_counts, discount, min_gain, scratch
            )
            for wave_df in wave_dfs:
                scratch.discard(wave_df)
            successors = level.where(F.col("lift").isNotNull()).drop("probability")
            entries.append(
                successors.unionByName(states).withColumn("is_token", F.lit(False))
            )
            if max_context is None and states.isEmpty():
                break

        merged = reduce(DataFrame.unionByName, entries).groupBy("key")
        merged = merged.agg(
            F.max("count").alias("count"),
            F.bool_or("is_token").alias("is_token"),
            F.sum("lift").alias("lift"),
        )
        return SuffixTreeModel(
            Workspace(spark, "tree").save(merged), n_tokens, vocab_size, depth
        )


def _split_entries(entries: DataFrame) -> tuple[_BroadcastEntries, DataFrame]:
    """Collect up to :data:`BROADCAST_ENTRIES` most frequent entries; return them and the rest."""
    # Counts that sum to n have fewer than sqrt(2 n) distinct values, so their histogram is small.
    histogram = entries.groupBy("count").agg(F.count("*")).toArrow()
    counts, bin_sizes = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    excluded_counts = counts[np.cumsum(bin_sizes) > BROADCAST_ENTRIES]
    is_common = F.col("count") > int(excluded_counts.max(initial=0))
    common = (
        entries.where(is_common).select("key", "count", "is_token", "lift").toArrow()
    )
    ngrams = entries.where(~F.col("is_token"))
    bloom_filter = build_bloom_filter(ngrams, ngrams.count())
    columns = (column.to_numpy() for column in common.columns)
    return _BroadcastEntries(*columns, bloom_filter), entries.where(~is_common)


def _score_texts(
    common: _BroadcastEntries, index: pd.Index, depth: int, texts: pa.Array
) -> tuple:
    """Compute each text's partial score from the broadcast entries.

    Returns, per text: the token count, the number of tokens found in ``common``, their sum of
    log10(count + 1), the total lift, and the unmatched keys that still need to be joined.
    """
    ngram_levels = _iter_ngram_keys(texts, depth + 1)
    levels = [next(ngram_levels)]
    for keys, text_ids in ngram_levels:
        candidates = np.flatnonzero(might_contain(common.sequences, keys))
        levels.append((keys[candidates], text_ids[candidates]))
    keys, text_ids = map(np.concatenate, zip(*levels))
    n_symbols = len(levels[0][0])
    entry_idx = index.get_indexer(keys)
    is_rare = entry_idx < 0
    matched_idx = entry_idx[~is_rare]
    matched_text_ids = text_ids[~is_rare]
    is_token = common.is_token[matched_idx]

    rare_offsets = offsets_of(np.bincount(text_ids[is_rare], minlength=len(texts)))
    rare_keys = keys[is_rare][np.argsort(text_ids[is_rare], kind="stable")]
    return (
        np.bincount(text_ids[:n_symbols]) - 1,
        np.bincount(matched_text_ids[is_token], minlength=len(texts)),
        np.bincount(
            matched_text_ids[is_token],
            np.log10(common.counts[matched_idx[is_token]] + 1),
            len(texts),
        ),
        np.bincount(matched_text_ids, common.lifts[matched_idx], len(texts)),
        binary_column(rare_keys, rare_offsets),
    )


def _score_broadcast_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``sums`` over the broadcast entries and the ``keys`` left to join."""
    index = pd.Index(shared.value.keys)
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            *values, rare_keys = _score_texts(
                shared.value, index, depth, batch["text"][chunk]
            )
            digests = gather(batch[chunk], "digest", TEXT_SUMS_DTYPE["digest"])
            sums = np.rec.fromarrays([digests, *values], TEXT_SUMS_DTYPE)
            packed = binary_column(sums, np.arange(len(sums) + 1))
            yield pa.record_batch({"sums": packed, "keys": rare_keys})


def _compute_text_sums(
    texts: DataFrame, model: SuffixTreeModel, scratch: Workspace
) -> DataFrame:
    """Materialize one :data:`TEXT_SUMS_DTYPE` row per distinct text ``digest``."""
    common, rare_entries = _split_entries(model.entries)
    common_bc = texts.sparkSession.sparkContext.broadcast(common)
    score_batches = partial(
        _score_broadcast_batches, shared=common_bc, depth=model.depth
    )
    n_rare, n_lookups = rare_entries.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    # Rare entries are stored twice: once in the model and once in the lookup buckets.
    waves = _waves(_LOOKED_UP_BYTES * n_lookups, model.train_tokens, 2 * n_rare)
    wave_id = F.pmod(F.xxhash64("text"), F.lit(waves))
    with entry_sums(
        rare_entries, n_rare, parts_for(texts, _BUCKET_BYTES * waves)
    ) as look_up:
        wave_dfs = [
            scratch.save(look_up(texts.where(wave_id == n), score_batches))
            for n in range(waves)
        ]
    common_bc.destroy()
    return scratch.save(reduce(DataFrame.union, wave_dfs).dropDuplicates(["digest"]))


def score_with_suffix_tree(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score each row's ``text`` with the model and drop the ``text`` column.

    Adds ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``, the
    log10 probability under the unigram root; and ``score``, the log10 probability using the longest
    matching state at each token. A null or empty text is a single end token, and texts are never
    truncated. A model fitted on no texts scores 0, and empty input returns no rows. ``docs`` is
    evaluated several times, so it must be deterministic.
    """
    spark = docs.sparkSession
    text_digest = F.unhex(F.sha2(text_bytes(), 256))
    digest_col, tokens_col, known_col, log_sum_col, lift_col = temp_cols = (
        unique_column_names(docs, *TEXT_SUMS_DTYPE.names)
    )
    with Workspace(spark, "scores") as scratch:
        texts = docs.select(text_digest.alias("digest"), text_bytes().alias("text"))
        sums = _compute_text_sums(texts, model, scratch).toDF(*temp_cols)
        log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
        base_score = F.col(log_sum_col) - F.col(tokens_col) * log_normalizer
        keyed_docs = docs.withColumn(digest_col, text_digest).drop("text")
        scored = keyed_docs.join(sums, digest_col, "left").withColumns(
            {
                "n_tokens": F.col(tokens_col),
                "n_known": F.col(known_col),
                "base_score": base_score,
                "score": base_score + F.col(lift_col),
            }
        )
        return Workspace(spark, "lm-scores").save(scored.drop(*temp_cols))
