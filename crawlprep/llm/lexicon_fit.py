"""Fit the terms and weights of a toxicity lexicon to labelled texts.

Spark counts words and stems by label, then matches all discriminative ones against the examples.
Terms are added by greedy forward selection, each with the weight that most reduces the squared
error of the scores. This excludes ordinary words that a toxic text shares with its duplicates,
and assigns a low weight to words that occasionally appear in clean texts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.arrays import offsets_of, segment_ids, run_starts
from crawlprep.llm.batches import (
    as_contiguous_array,
    map_batches,
    with_computed_columns,
)
from crawlprep.llm.columns import text_bytes
from crawlprep.llm.labels import MAX_EXAMPLES
from crawlprep.llm.toxicity import Lexicon, LexiconMatcher, iter_normalized_words
from crawlprep.storage.workspace import Workspace

STEM_LENGTHS = range(4, 11)
WEIGHTS = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4)
# Minimum ratio of a candidate term's frequency in toxic texts to its frequency in clean texts.
MIN_RATE_RATIO = 10


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each normalized word in toxic and clean examples."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "label": pa.int32(), "n": pa.int64()})
        for batch in batches:
            counts_by_label = {0: Counter(), 1: Counter()}
            for words, label in zip(
                iter_normalized_words(batch["text"]), batch["label"].to_pylist()
            ):
                counts_by_label[label].update(words)
            for label, counts in counts_by_label.items():
                columns = [list(counts), [label] * len(counts), list(counts.values())]
                yield pa.record_batch(columns, schema)

    counts = map_batches(examples, count_words, "word string, label int, n long")
    return counts.groupBy("word").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"),
        F.sum(F.col("n") * (1 - F.col("label"))).alias("clean"),
    )


def _select_candidate_terms(word_counts: DataFrame) -> list[str]:
    """Return the words and stems that are overrepresented in toxic examples, most frequent first."""
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    ]
    terms = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            F.col("toxic") / total_toxic
            > MIN_RATE_RATIO * (F.col("clean") + 1) / total_clean
        )
    )
    sorted_terms = terms.toArrow().sort_by(
        [("toxic", "descending"), ("term", "ascending")]
    )
    return sorted_terms["term"].to_pylist()


def _collect_term_matches(
    examples: DataFrame, base: Lexicon, terms: list[str], limit: int
) -> pa.Table:
    """Collect each example's label and word count, and the position and id of each matched term."""

    def create_match_fn():
        matcher = LexiconMatcher(replace(base, terms=dict.fromkeys(terms, 1.0)))
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}

        def match_terms(
            texts: pa.Array,
        ) -> tuple[list[int], list[list[int]], list[list[int]]]:
            lengths, positions, term_ids = [], [], []
            for words in iter_normalized_words(texts):
                occurrences = matcher.occurrences(words)
                lengths.append(len(words))
                positions.append([position for position, _ in occurrences])
                term_ids.append([term_to_id[term] for _, term in occurrences])
            return lengths, positions, term_ids

        return match_terms

    schema = "n_words long, places array<int>, terms array<int>"
    return (
        with_computed_columns(examples, [F.col("text")], create_match_fn, schema)
        .select(
            F.xxhash64("text").alias("digest"), "label", "n_words", "places", "terms"
        )
        .orderBy("digest", "label")
        .limit(limit)
        .toArrow()
    )


class _FitState:
    """Tracks the current weight at each matched position and the total weight per example."""

    def __init__(self, matches: pa.Table, base: Lexicon, n_terms: int):
        self.base = base
        self.labels = matches["label"].to_numpy()
        self.n_words = matches["n_words"].to_numpy()
        example_ids = segment_ids(pc.list_value_length(matches["terms"]).to_numpy())
        term_ids, positions = (
            as_contiguous_array(matches[name]).flatten().to_numpy()
            for name in ("terms", "places")
        )
        starts = run_starts(example_ids, positions)
        position_ids = segment_ids(np.diff(starts, append=len(positions)))[
            np.argsort(term_ids, kind="stable")
        ]
        self.spots_of = np.split(
            position_ids, offsets_of(np.bincount(term_ids, minlength=n_terms))[1:-1]
        )
        self.example_at = example_ids[starts]
        self.weight_at = np.zeros(len(starts))
        self.sums = np.zeros(len(matches))

    def _raised(self, term_id: int, weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the examples containing a term, and their totals if it were given ``weight``."""
        position_ids = self.spots_of[term_id]
        starts = run_starts(self.example_at[position_ids])
        example_ids = self.example_at[position_ids[starts]]
        increments = np.add.reduceat(
            (weight - self.weight_at[position_ids]).clip(0), starts
        )
        return example_ids, self.sums[example_ids] + increments

    def _error(self, example_ids: np.ndarray, sums: np.ndarray) -> float:
        scores = self.base.score(sums, self.n_words[example_ids])
        return np.square(scores - self.labels[example_ids]).sum()

    def precision(self, term_id: int, prior: float) -> float:
        """Return the toxic fraction of a term's examples, with ``prior`` as one pseudo-example."""
        example_ids, _ = self._raised(term_id, 0)
        return float((self.labels[example_ids].sum() + prior) / (len(example_ids) + 1))

    def best_weight(self, term_id: int) -> tuple[float, float]:
        """Return a term's largest error reduction and the weight that achieves it."""
        baseline_error = self._error(*self._raised(term_id, 0))
        return max(
            (baseline_error - self._error(*self._raised(term_id, w)), w)
            for w in WEIGHTS
        )

    def add(self, term_id: int, weight: float) -> None:
        example_ids, sums = self._raised(term_id, weight)
        self.sums[example_ids] = sums
        position_ids = self.spots_of[term_id]
        self.weight_at[position_ids] = np.maximum(self.weight_at[position_ids], weight)


def fit_lexicon(
    examples: DataFrame,
    base: Lexicon | None = None,
    *,
    max_examples: int = MAX_EXAMPLES,
    min_gain: float = 1.2,
) -> Lexicon:
    """Extend and reweight a lexicon from examples with ``text`` and a ``label`` of 0 or 1.

    Examples are deduplicated, and the fit uses the matches of at most ``max_examples``. Every word
    and stem that passes ``MIN_RATE_RATIO`` is a candidate. A new term must reduce the error by at
    least ``min_gain``, which by default requires more than one example. All terms of ``base`` are
    retained, and their weights are unchanged if there are no examples.
    """
    base = base or Lexicon()
    with Workspace(examples.sparkSession, "lexicon") as scratch:
        train_df = examples.select(
            text_bytes().alias("text"), F.col("label").cast("int")
        )
        train_df = scratch.save(train_df.distinct())
        candidates = _select_candidate_terms(
            scratch.save(_count_words_by_label(train_df))
        )
        terms = list(dict.fromkeys([*base.terms, *candidates]))
        state = _FitState(
            _collect_term_matches(train_df, base, terms, max_examples), base, len(terms)
        )

    weights = {}
    for term_id, (term, prior) in enumerate(base.terms.items()):
        weights[term] = state.precision(term_id, prior)
        state.add(term_id, weights[term])
    # Each example's error is at most 1, so a term's gain is bounded by its match count.
    candidate_ids = [
        i
        for i, position_ids in enumerate(state.spots_of)
        if len(position_ids) >= min_gain
    ]
    while gains := {
        i: best for i in candidate_ids if (best := state.best_weight(i))[0] >= min_gain
    }:
        best_id = max(gains, key=lambda i: (round(gains[i][0], 6), -len(terms[i])))
        weights[terms[best_id]] = gains.pop(best_id)[1]
        state.add(best_id, weights[terms[best_id]])
        candidate_ids = list(gains)
    return replace(base, terms=weights)
