"""Voronoi partitioning and similarity self-join of sets under the Jaccard distance metric.

Sets are sorted arrays of distinct integers. Each has a component label. Sets that share a label
are known to be connected, so a region with a single label needs no further comparisons.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from crawlprep.llm.arrays import segment_ids, value_counts

NUM_PIVOTS = 16
MAX_LEAF_SETS = 32
# A cell that holds more than this fraction of its region is not partitioned further.
MAX_SHARE = 0.75

_MAX_MATRIX_COLUMNS = 2**13
_ROUNDING_TOLERANCE = 1e-9

Sets = Sequence[np.ndarray]


def _iter_incidence_matrices(sets: Sets, elements: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` by sorted ``elements``, in chunks of bounded width."""
    values = np.concatenate(sets)
    columns = elements.searchsorted(values).clip(max=len(elements) - 1)
    is_present = elements[columns] == values
    rows = segment_ids(list(map(len, sets)))[is_present]
    columns = columns[is_present]
    for start in range(0, len(elements), _MAX_MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(sets), min(_MAX_MATRIX_COLUMNS, len(elements) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MAX_MATRIX_COLUMNS)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix


def compare_sets(
    sets: Sets, other_sets: Sets, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard distances and an exact mask of pairs at least ``percent`` similar."""
    elements, _ = value_counts(np.concatenate(other_sets))
    intersection = np.zeros((len(sets), len(other_sets)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(sets, elements),
        _iter_incidence_matrices(other_sets, elements),
    ):
        intersection += (left @ right.T).astype(np.int64)
    union = (
        np.add.outer(list(map(len, sets)), list(map(len, other_sets))) - intersection
    )
    return 1 - intersection / union, 100 * intersection >= percent * union


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def partition_by_pivots(
    sets: Sets, labels: np.ndarray, pivots: Sets, pivot_labels: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated labels and a set-by-cell membership matrix.

    A set that matches a pivot takes its label. Well-separated pivots become the centres of the
    Voronoi cells, and cell 0 holds the outliers far from every centre. If two sets within the
    radius are in different cells, the triangle inequality puts each of them at most twice the
    radius farther from the other's centre than from its own. Such sets are replicated into the
    lower-numbered cell, so every matching pair shares at least one cell.
    """
    radius = 1 - percent / 100
    pivot_distances, pivot_adjacency = compare_sets(pivots, pivots, percent)
    distances, matches = compare_sets(sets, pivots, percent)
    pivot_labels = _propagate_min_labels(pivot_adjacency, pivot_labels)
    labels = np.where(matches.any(axis=1), pivot_labels[matches.argmax(axis=1)], labels)

    centres: list[int] = []
    min_separation = min(3 * radius, 0.9)
    for pivot in range(len(pivots)):
        if (pivot_distances[pivot, centres] > min_separation).all():
            centres.append(pivot)
    distances = np.column_stack(
        [np.full(len(sets), min_separation), distances[:, centres]]
    )
    margins = np.array([radius, *[2 * radius] * len(centres)]) + _ROUNDING_TOLERANCE
    within_margin = distances - distances.min(axis=1, keepdims=True) <= margins
    return labels, within_margin & (
        np.arange(len(margins)) <= distances.argmin(axis=1)[:, None]
    )


def join_region(
    sets: Sets, labels: np.ndarray, percent: int, can_split: bool = True
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form the same connected components as the matches among ``sets``."""
    if (labels == labels[0]).all():
        return
    if len(sets) <= MAX_LEAF_SETS or not can_split:
        min_labels = _propagate_min_labels(compare_sets(sets, sets, percent)[1], labels)
        yield from zip(labels.tolist(), min_labels.tolist())
        return
    step = len(sets) // NUM_PIVOTS
    pivot_slice = slice(0, step * NUM_PIVOTS, step)
    new_labels, cells = partition_by_pivots(
        sets, labels, sets[pivot_slice], labels[pivot_slice], percent
    )
    yield from zip(labels.tolist(), new_labels.tolist())
    for members in filter(len, map(np.flatnonzero, cells.T)):
        can_split_cell = len(members) <= MAX_SHARE * len(sets)
        yield from join_region(
            [sets[i] for i in members], new_labels[members], percent, can_split_cell
        )
