"""Exact substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus does not fit in one task, so the corpus is partitioned such
that identical windows (substrings of the minimum length) are always colocated:

1. A window's anchor is its minimizer: the substring of about half its length with the smallest
   hash. A counting pass finds the anchors that occur in at least two documents; a window with
   any other anchor cannot be a duplicate.
2. Each shared anchor maps to one partition key (``home``). Consecutive windows with the same key
   form a piece, so a copied passage is shuffled as a unit. To limit skew, frequent anchors get
   their own keys, and the windows of very frequent anchors are hash-partitioned individually.
3. Pieces with the same key are suffix-sorted together. Adjacent suffixes whose common prefix
   covers a full window are matches, and all but those with the smallest ``doc_id`` are duplicates.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.functions import unique_column_names
from crawlprep.llm.arrays import (
    mix64,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_starts,
    unaligned_uint64_view,
)
from crawlprep.llm.batches import (
    CHUNK_BYTES,
    binary_column,
    binary_parts,
    map_groups,
    with_computed_columns,
)
from crawlprep.llm.blocks import DocumentBlocks
from crawlprep.llm.census import KeyCounter, KeyOccurrences, SharedKeys
from crawlprep.llm.columns import row_digest, text_bytes
from crawlprep.llm.packing import gather, scatter
from crawlprep.llm.suffix_sort import adjacent_common_prefixes, sort_suffixes
from crawlprep.storage.workspace import Workspace

_SCAN_BYTES = 2**15
_SORT_BYTES = 2**18
_PLACE_BYTES = 2**11

# Byte range ``start`` to ``end`` of a row. A ``settled`` piece is a known duplicate, so it is
# shuffled without its content.
_PIECE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("digest", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("home", "<u4"),
        ("settled", "?"),
    ]
)


class SkewThresholds(NamedTuple):
    """Anchor counts above which the anchor, or each of its windows, gets its own partition key."""

    common: int = 500
    very_common: int = 50_000


class _Segments(NamedTuple):
    """Runs of consecutive windows sharing an anchor, as ranges of start offsets within a block."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor hash of each window of ``data``."""
    words = unaligned_uint64_view(data) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(29)
    anchor_bytes = 8 * max(1, length // 16)
    count = len(data) - anchor_bytes + 1
    min_hashes = np.zeros(count, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        min_hashes += words[offset : offset + count]
        min_hashes *= np.uint64(0xBF58476D1CE4E5B9)
    covered = 1
    num_candidates = length - anchor_bytes + 1
    while step := min(covered, num_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    num_windows = max(len(data) - length + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[(offsets - length + 1).clip(0)] = True
    anchors = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _SCAN_BYTES):
        hashes = _window_anchors(
            data[chunk_start : chunk_start + _SCAN_BYTES + length - 1], length
        )
        is_start = (
            np.append(True, hashes[1:] != hashes[:-1])
            | is_boundary[chunk_start : chunk_start + len(hashes)]
        )
        starts.append(np.flatnonzero(is_start) + chunk_start)
        anchors.append(hashes[is_start])
    anchors = mix64(np.concatenate(anchors))
    starts = np.concatenate(starts)
    ends = starts + np.diff(starts, append=num_windows)
    rows = offsets.searchsorted(starts, "right") - 1
    within_row = starts + length <= offsets[rows + 1]
    return _Segments(
        anchors[within_row], rows[within_row], starts[within_row], ends[within_row]
    )


def _build_anchor_holdings(texts: pa.ChunkedArray, length: int) -> KeyOccurrences:
    segments = _find_segments(*binary_parts(texts), length)
    return KeyOccurrences(
        segments.anchors, segments.rows, segments.starts // _PLACE_BYTES
    )


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_size: np.ndarray | int
) -> tuple:
    """Split ranges into chunks of at most ``max_size``; return their range indices, starts, ends."""
    max_size = np.broadcast_to(max_size, starts.shape)
    num_chunks = -(-(ends - starts) // max_size)
    range_idx = segment_ids(num_chunks)
    chunk_starts = (
        starts[range_idx]
        + concat_ranges(np.zeros_like(starts), num_chunks) * max_size[range_idx]
    )
    return (
        range_idx,
        chunk_starts,
        np.minimum(chunk_starts + max_size[range_idx], ends[range_idx]),
    )


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans within each row and return them in sorted order."""
    spans = spans[np.lexsort((spans["start"], spans["digest"]))]
    row_base = (
        segment_ids(np.diff(run_starts(spans["digest"]), append=len(spans))).astype(
            np.int64
        )
        << 32
    )
    max_end = np.maximum.accumulate(row_base + spans["end"])
    group_starts = np.flatnonzero(
        row_base + spans["start"] > np.append(-1, max_end)[:-1]
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _pack_pieces_by_bucket(
    block: pa.Table,
    shared: SharedKeys,
    length: int,
    buckets: int,
    spread: SkewThresholds,
) -> pa.Table:
    """Split a block into pieces and pack them into shuffle buckets by partition key."""
    data, offsets = binary_parts(block["text"])
    segments = _find_segments(data, offsets, length)
    counts, partition_keys = shared.look_up(segments.anchors)
    partition_keys = np.where(
        counts > spread.common, segments.anchors.astype(np.uint32), partition_keys
    )
    _, rows, starts, ends, partition_keys, counts = (
        a[counts > 1] for a in (*segments, partition_keys, counts)
    )
    is_hot = counts > spread.very_common
    run_ids = np.cumsum(starts != np.append(0, ends)[:-1])
    group_starts = run_starts(partition_keys, is_hot, run_ids)
    ends = np.maximum.reduceat(ends, group_starts)
    range_idx, starts, ends = _split_ranges(
        starts[group_starts], ends, 2 * _PLACE_BYTES
    )
    rows, partition_keys, is_hot = (
        values[group_starts[range_idx]] for values in (rows, partition_keys, is_hot)
    )

    def iter_contents(starts: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
        view = memoryview(data)
        return (
            view[a:b] for a, b in zip(starts.tolist(), (ends + length - 1).tolist())
        )

    # Among identical pieces in the block, only those with the smallest id need further comparison.
    doc_ids = block["doc_id"].to_numpy()
    first_ids = {}
    is_duplicate = np.array(
        [
            first_ids.setdefault(bytes(content), doc_id) < doc_id
            for content, doc_id in zip(
                iter_contents(starts, ends), doc_ids[rows].tolist()
            )
        ],
        bool,
    )
    is_hot &= ~is_duplicate
    range_idx, starts, ends = _split_ranges(
        starts, ends, np.where(is_hot, 1, ends - starts)
    )
    rows, partition_keys, needs_rehash = (
        rows[range_idx],
        partition_keys[range_idx],
        is_hot[range_idx],
    )
    partition_keys[needs_rehash] = list(
        map(
            xxhash.xxh32_intdigest,
            iter_contents(starts[needs_rehash], ends[needs_rehash]),
        )
    )

    pieces = np.zeros(len(range_idx), _PIECE_DTYPE)
    pieces["doc_id"], pieces["digest"] = doc_ids[rows], block["digest"].to_numpy()[rows]
    pieces["start"], pieces["end"] = (
        starts - offsets[rows],
        ends + length - 1 - offsets[rows],
    )
    pieces["home"], pieces["settled"] = partition_keys, is_duplicate[range_idx]
    is_candidate = ~pieces["settled"]
    pieces = np.concatenate([pieces[is_candidate], _merged(pieces[~is_candidate])])
    starts, ends = starts[is_candidate], ends[is_candidate]
    bucket = pieces["home"] % buckets
    packed = scatter(bucket, pieces=pieces)

    order = np.argsort(bucket[: len(starts)], kind="stable")
    content = np.frombuffer(
        b"".join(iter_contents(starts[order], ends[order])), np.uint8
    )
    sizes = np.bincount(bucket[: len(starts)], ends - starts + length - 1, buckets)
    content_offsets = offsets_of(sizes[packed["to"].to_numpy()].astype(np.int64))
    return packed.append_column("content", binary_column(content, content_offsets))


def _find_duplicate_spans(
    pieces: np.ndarray, data: np.ndarray, length: int
) -> np.ndarray:
    """Return the spans whose windows also occur in a piece with a smaller ``doc_id``."""
    sizes = pieces["end"] - pieces["start"]
    offsets = offsets_of(sizes)
    piece_idx = segment_ids(sizes)
    is_window_start = np.arange(len(data)) + length <= offsets[1:][piece_idx]
    windows = sort_suffixes(data, length)
    windows = windows[is_window_start[windows]]
    group_starts = np.flatnonzero(
        np.append(0, adjacent_common_prefixes(data, windows, length)) < length
    )
    doc_ids = pieces["doc_id"][piece_idx[windows]]
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(doc_ids)),
    )

    duplicate_mask = np.zeros(len(data) + 1, np.int8)
    duplicate_mask[windows[doc_ids > min_ids] + 1] = 1
    starts, ends = np.flatnonzero(np.diff(duplicate_mask)).reshape(-1, 2).T
    spans = pieces[piece_idx[starts]]
    spans["start"] += starts - offsets[piece_idx[starts]]
    spans["end"] = spans["start"] + (ends - starts) + length - 1
    return spans


def _find_bucket_duplicates(bucket: pa.Table, length: int, blocks: int) -> pa.Table:
    """Find the duplicate spans in a bucket and pack them by the block of their source row."""
    pieces = gather(bucket, "pieces", _PIECE_DTYPE)
    spans = [pieces[pieces["settled"]]]
    pieces = pieces[~pieces["settled"]]
    sizes = pieces["end"] - pieces["start"]
    contents = binary_column(gather(bucket, "content", np.uint8), offsets_of(sizes))
    order = np.argsort(pieces["home"])
    partition_starts = run_starts(pieces["home"][order])
    batch_starts = partition_starts[
        run_starts(offsets_of(sizes[order])[partition_starts] // _SORT_BYTES)
    ]
    for batch in np.split(order, batch_starts)[1:]:
        spans.append(
            _find_duplicate_spans(
                pieces[batch], binary_parts(contents.take(batch))[0], length
            )
        )
    spans = _merged(np.concatenate(spans))
    return scatter(spans["digest"] % blocks, pieces=spans)


def _group_spans_by_row(block: pa.Table) -> pa.Table:
    spans = _merged(gather(block, "pieces", _PIECE_DTYPE))
    row_starts = run_starts(spans["digest"])
    bounds = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(row_starts, len(spans)).astype(np.int32), bounds
    )
    return pa.table({"digest": spans["digest"][row_starts], "spans": span_lists})


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    into: str = "removed_spans",
    block_bytes: int = CHUNK_BYTES,
    spread: SkewThresholds = SkewThresholds(),
) -> DataFrame:
    """Add column ``into`` with the sorted, maximal byte spans that duplicate an earlier document.

    A byte of the UTF-8 text is a duplicate if it lies in a substring of ``min_bytes`` bytes that
    also occurs in a document with a smaller ``doc_id``. Substrings are matched against the
    original input and never cross document boundaries. Rows with equal ids are not deduplicated
    against each other, and rows with a null id are excluded from matching. Null texts and texts
    shorter than ``min_bytes`` have no spans. ``block_bytes`` and ``spread`` affect only how the
    work is partitioned, not the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = docs.sparkSession
    with Workspace(spark, "repeats") as scratch:
        blocks = DocumentBlocks(
            docs.filter(F.col("doc_id").isNotNull()), scratch, block_bytes
        )
        anchor_counter = KeyCounter(
            blocks, partial(_build_anchor_holdings, length=min_bytes), scratch
        )
        pack_pieces = partial(
            _pack_pieces_by_bucket,
            length=min_bytes,
            buckets=blocks.count,
            spread=spread,
        )
        find_duplicates = partial(
            _find_bucket_duplicates, length=min_bytes, blocks=blocks.count
        )
        pieces_df = anchor_counter.map_blocks(
            pack_pieces, "to int, pieces binary, content binary"
        )
        spans_df = map_groups(pieces_df, "to", find_duplicates, "to int, pieces binary")
        spans_type = "array<struct<start: int, end: int>>"
        row_spans_df = map_groups(
            spans_df, "to", _group_spans_by_row, f"digest long, spans {spans_type}"
        )
        saved_spans_df = Workspace(spark, "repeated-spans").save(row_spans_df)
    digest_col, spans_col = unique_column_names(docs, "digest", "found")
    return (
        docs.withColumn(digest_col, row_digest())
        .join(saved_spans_df.toDF(digest_col, spans_col), digest_col, "left")
        .withColumn(into, F.coalesce(spans_col, F.array().cast(spans_type)))
        .drop(digest_col, spans_col)
    )


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "end")),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, **partition_options
) -> DataFrame:
    """Add ``removed_spans`` (see :func:`with_repeated_spans`) and ``kept``, the remaining bytes.

    Texts are searched in full regardless of length. Empty input produces empty output.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
        return [[b"".join(parts) for parts in _iter_retained_segments(texts, spans)]]

    annotated_df = with_repeated_spans(docs, min_bytes, **partition_options)
    inputs = [text_bytes(), F.col("removed_spans")]
    return with_computed_columns(
        annotated_df, inputs, lambda: strip_spans, "kept binary"
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, **partition_options
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns.

    If a span boundary splits a multibyte character, its remaining bytes are dropped so the text
    stays valid UTF-8. A fully duplicated text becomes empty, and a null text stays null.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> list[list[str]]:
        retained = _iter_retained_segments(texts, spans)
        return [
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in retained
            ]
        ]

    spans_col, deduped_col = unique_column_names(docs, "removed", "rest")
    annotated_df = with_repeated_spans(
        docs, min_bytes, into=spans_col, **partition_options
    )
    deduped_df = with_computed_columns(
        annotated_df,
        [text_bytes(), F.col(spans_col)],
        lambda: strip_spans,
        f"{deduped_col} string",
    )
    text = F.when(F.size(spans_col) > 0, F.col(deduped_col)).otherwise(F.col("text"))
    return deduped_df.withColumn("text", text).drop(spans_col, deduped_col)
