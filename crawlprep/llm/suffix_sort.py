"""Two-stage suffix sorting to a fixed depth (based on Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than the next suffix) are sorted by comparing bytes. Every
other suffix is one byte followed by a smaller suffix, so its position is induced in a single
ascending scan over the first-byte buckets. The input is treated as zero-padded at the end.
"""

import numpy as np

from crawlprep.llm.arrays import (
    offsets_of,
    segment_ids,
    concat_ranges,
    run_starts,
    unaligned_uint64_view,
)


def _padded_words(data: np.ndarray, depth: int) -> np.ndarray:
    return unaligned_uint64_view(np.concatenate([data, np.zeros(depth + 8, np.uint8)]))


def _sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort eight bytes at a time, re-sorting only tied groups that differ in the next eight."""
    keys = words[suffixes].byteswap()
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = words[offset:][suffixes]
        split_points = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        if not len(split_points):
            continue
        group_ids = offsets_of(~is_tied)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[split_points]] = True
        rows = np.flatnonzero(needs_sort[group_ids])
        by_key = rows[np.argsort(keys[rows].byteswap())]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
        ]
        suffixes[rows], keys[rows] = suffixes[by_group], keys[by_group]
        is_tied &= keys[1:] == keys[:-1]
    return suffixes


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    starts = run_starts(data)
    run_lengths = np.diff(starts, append=len(data))
    is_s_type = np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], False), run_lengths
    )
    s_suffixes = _sort_directly(
        _padded_words(data, depth), np.flatnonzero(is_s_type), depth
    )
    s_offsets = offsets_of(np.bincount(data[s_suffixes], minlength=256))
    run_length_by_end = np.zeros(len(data), np.int32)
    run_length_by_end[starts + run_lengths - 1] = run_lengths

    # A bucket's seeds are the suffixes whose second byte is smaller than their first.
    seeds: list[list[np.ndarray]] = [[s_suffixes[:0]] for _ in range(256)]
    seeds[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        induced = _expand_seed_runs(np.concatenate(seeds[byte]), run_length_by_end)
        bucket = np.concatenate(
            [induced, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        buckets.append(bucket)
        predecessors = bucket[bucket > 0] - 1
        predecessors = predecessors[data[predecessors] > byte]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for group in np.split(predecessors, run_starts(data[predecessors]))[1:]:
            seeds[data[group[0]]].append(group)
    return np.concatenate(buckets)


def _expand_seed_runs(seeds: np.ndarray, run_length_by_end: np.ndarray) -> np.ndarray:
    """Return the seeds, then the earlier suffixes in their byte runs, by increasing run length."""
    extra_lengths = run_length_by_end[seeds] - 1
    run_seeds = seeds[extra_lengths > 0]
    extra_lengths = extra_lengths[extra_lengths > 0]
    steps = concat_ranges(np.ones(len(extra_lengths), np.int64), extra_lengths)
    expanded = run_seeds[segment_ids(extra_lengths)] - steps
    return np.concatenate([seeds, expanded[np.argsort(steps, kind="stable")]])


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    words = _padded_words(data, depth)
    lcp = np.full(max(len(suffixes) - 1, 0), depth, np.int32)
    is_matching = np.ones(len(lcp), bool)
    for offset in range(0, depth, 8):
        keys = words[offset:][suffixes]
        mismatches = np.flatnonzero(is_matching & (keys[1:] != keys[:-1]))
        diff_bits = keys[mismatches] ^ keys[mismatches + 1]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[mismatches] = np.minimum(equal_bytes.astype(np.int32) + offset, depth)
        is_matching[mismatches] = False
    return lcp
