"""An additive quality classifier built from lookup tables (Lou et al., "GA2M", 2013).

Features are binned. Cyclic boosting visits each feature in turn, fits a shallow tree to the
gradients of its bins, and adds the tree to that feature's table. The feature pairs that best
explain the residuals then get two-dimensional interaction tables in the same way. Scoring sums
one cell from each table, so every prediction can be explained term by term.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.batches import binary_column, binary_parts, with_computed_columns
from crawlprep.llm.columns import text_bytes
from crawlprep.llm.labels import MAX_EXAMPLES
from crawlprep.llm.text_features import FEATURES, measure

_CHUNK_BYTES = 2**20
_RIDGE_PENALTY = 1.0


class Term(NamedTuple):
    """A log-odds lookup table over the bins of one or two features; ``cuts`` are the bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, values: np.ndarray, features: tuple[int, ...], bins: int) -> "Term":
        bin_edges = tuple(_cuts(values[:, feature], bins) for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            edges.searchsorted(values[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions, with one row per example and one column per term."""
        term_scores = [term.table.ravel()[term.cells(values)] for term in self.terms]
        return (
            np.column_stack(term_scores) if term_scores else np.zeros((len(values), 0))
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.contributions(values).sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next observed value."""
    distinct = np.unique(values)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, bins) / bins, method="lower")
    )
    quantiles = quantiles[quantiles < distinct[-1]]
    return (quantiles + distinct[distinct.searchsorted(quantiles, "right")]) / 2


def _find_best_split(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, int]:
    """Return the gain and index of the best split of a one-dimensional histogram."""
    if len(gradient) < 2:
        return 0.0, 0
    g, h = np.cumsum(gradient), np.cumsum(hessian)
    gains = g[:-1] ** 2 / (h[:-1] + _RIDGE_PENALTY) + (g[-1] - g[:-1]) ** 2 / (
        h[-1] - h[:-1] + _RIDGE_PENALTY
    )
    return gains.max() - g[-1] ** 2 / (h[-1] + _RIDGE_PENALTY), int(gains.argmax()) + 1


def _fit_shallow_tree(
    gradient: np.ndarray, hessian: np.ndarray, axes: tuple[int, ...]
) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of a tree whose levels split a histogram along ``axes``."""
    if axes:
        axis = axes[0]
        other_axes = tuple(dim for dim in range(gradient.ndim) if dim != axis)
        gain, split_index = _find_best_split(
            gradient.sum(other_axes), hessian.sum(other_axes)
        )
        if split_index:
            children = zip(
                np.split(gradient, [split_index], axis),
                np.split(hessian, [split_index], axis),
            )
            (left_gain, left), (right_gain, right) = (
                _fit_shallow_tree(*child, axes[1:]) for child in children
            )
            return gain + left_gain + right_gain, np.concatenate([left, right], axis)
    return 0.0, np.full(
        gradient.shape, gradient.sum() / (hessian.sum() + _RIDGE_PENALTY)
    )


def _fit_next_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[float, np.ndarray]:
    probs = _sigmoid(log_odds)
    histograms = term.histogram(cells, labels - probs), term.histogram(
        cells, probs * (1 - probs)
    )
    axis_orders = [(0, 0)] if len(term.features) == 1 else [(0, 1), (1, 0)]
    return max(
        (_fit_shallow_tree(*histograms, axes) for axes in axis_orders),
        key=lambda tree: tree[0],
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    learning_rate: float,
    tolerance: float,
) -> None:
    """Update tables and log-odds in place until the mean loss converges within ``tolerance``."""
    cells = [term.cells(values) for term in terms]
    prev_loss = np.inf
    while (
        prev_loss - (loss := np.mean(np.logaddexp(0, log_odds) - labels * log_odds))
        > tolerance
    ):
        prev_loss = loss
        for term, term_cells in zip(terms, cells):
            step = learning_rate * _fit_next_tree(term, term_cells, labels, log_odds)[1]
            np.add(term.table, step, out=term.table)
            log_odds += step.ravel()[term_cells]


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 128,
    pair_bins: int = 24,
    pairs: int = 8,
    learning_rate: float = 0.05,
    tolerance: float = 5e-5,
    balanced: bool = True,
) -> AdditiveModel:
    """Fit a main effect per column of ``values``, plus the top ``pairs`` pairwise interactions.

    A ``balanced`` model predicts as if both classes were equally common, so that a threshold
    means the same regardless of class imbalance in the training data.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    columns = range(values.shape[1])
    log_odds = np.full(len(labels), intercept)
    main_effects = [Term.blank(values, (column,), bins) for column in columns]
    _boost(main_effects, values, labels, log_odds, learning_rate, tolerance)

    def estimate_gain(term: Term) -> float:
        return _fit_next_tree(term, term.cells(values), labels, log_odds)[0]

    all_pairs = (
        Term.blank(values, pair, pair_bins) for pair in combinations(columns, 2)
    )
    interactions = sorted(all_pairs, key=estimate_gain, reverse=True)[:pairs]
    _boost(interactions, values, labels, log_odds, learning_rate, tolerance)
    has_both_classes = 0 < labels.sum() < len(labels)
    return AdditiveModel(
        0.0 if balanced and has_both_classes else intercept,
        (*main_effects, *interactions),
    )


def fit_quality_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, **fit_params
) -> AdditiveModel:
    """Fit the model on examples with ``text`` and ``label`` (1 for good, 0 for poor).

    Features are extracted in Spark, and the model is fitted on the driver to at most
    ``max_examples`` distinct examples. With no examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            binary_column(
                measure(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            )
        ]

    sample = (
        with_computed_columns(
            examples,
            [text_bytes()],
            lambda: extract_features,
            "values binary",
            _CHUNK_BYTES,
        )
        .select(F.xxhash64("text").alias("digest"), "label", "values")
        .distinct()
        .orderBy("digest", "label")
        .limit(max_examples)
        .toArrow()
    )
    values = (
        binary_parts(sample["values"])[0].view(np.float64).reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        values, sample["label"].to_numpy().astype(float), **fit_params
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``weakest_term``, its lowest term.

    Both depend only on the text, which is never truncated. Null and empty texts are scored as an
    all-zero feature vector. Ties for the lowest term resolve to the first in the model. All rows
    are preserved, so empty input gives empty output. No shuffle is required.
    """
    term_names = [
        " x ".join(FEATURES[feature] for feature in term.features)
        for term in model.terms
    ]

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, list[str | None]]:
        contributions = model.contributions(measure(texts))
        weakest_terms = (
            [term_names[i] for i in contributions.argmin(axis=1)]
            if term_names
            else [None] * len(texts)
        )
        return _sigmoid(model.intercept + contributions.sum(axis=1)), weakest_terms

    schema = "quality double, weakest_term string"
    return with_computed_columns(
        docs, [text_bytes()], lambda: score_batch, schema, _CHUNK_BYTES
    )
