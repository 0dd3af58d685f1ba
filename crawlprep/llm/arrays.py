"""NumPy helpers for runs of equal values, ragged arrays and hashing."""

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of rows that differ from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned 64-bit hashes, several times faster than ``argsort``.

    Each index is packed into the low bits of its hash before a plain sort. Only hashes with equal
    high bits can then be out of order, and a merge sort of the nearly sorted result is cheap.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def hash_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of ``n_buckets`` equal-width ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian integer in ``data[i:i + 8]``."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
