"""Find the keys, such as hashed shingles, that occur in more than one document of a corpus.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and
sends one entry per key to that key's hash bucket, which returns the totals for shared keys. A hot
key that occurs in a third of all documents therefore costs only one entry per block. There are
as many buckets as blocks, so the size of each stays bounded as the corpus grows.

Within a bucket, keys are truncated to 32 bits. Colliding keys are counted as one, which can only
overestimate a key's count, and does so equally for every document that contains it.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlprep.llm.arrays import mix64, segment_ids, run_starts
from crawlprep.llm.batches import map_groups
from crawlprep.llm.blocks import DocumentBlocks
from crawlprep.llm.packing import element_counts, gather, positions_in, scatter
from crawlprep.storage.workspace import Workspace

MAX_COUNT = 2**16 - 1

_HALF_BITS = np.uint64(32)


class KeyOccurrences(NamedTuple):
    """The 64-bit key, row index and small position id of each key occurrence in a block."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class SharedKeys:
    """A lookup table of the corpus-wide counts of one block's shared keys."""

    def __init__(self, key_counts: pa.Table, buckets: int):
        self._buckets = buckets
        bucket_ids = np.repeat(
            key_counts["bucket"].to_numpy(),
            element_counts(key_counts, "keys", np.uint32),
        )
        self._keys = bucket_ids.astype(np.uint64) << _HALF_BITS | gather(
            key_counts, "keys", np.uint32
        )
        self._counts = np.append(gather(key_counts, "counts", np.uint16), np.uint16(1))
        self._homes = np.append(gather(key_counts, "homes", np.uint32), np.uint32(0))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count, capped at :data:`MAX_COUNT`, and its origin id if shared.

        The count is 1 only if no other row contains the key. The origin id (``homes``) is a hash
        of the location of the key's first occurrence, so keys copied together have the same id.
        """
        indices = positions_in(self._keys, _compress_keys(keys, self._buckets))
        return self._counts[indices], self._homes[indices]


def _compress_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> _HALF_BITS) * np.uint64(
        buckets
    ) >> _HALF_BITS << _HALF_BITS | keys.astype(np.uint32)


def _build_key_report(
    occurrences: KeyOccurrences, block_id: int, buckets: int
) -> pa.Table:
    keys = _compress_keys(occurrences.keys, buckets)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    keys = keys[order[starts]]
    rows = occurrences.rows[order]
    in_one_row = np.minimum.reduceat(rows, starts) == np.maximum.reduceat(rows, starts)
    counts = np.where(
        in_one_row, 1, np.diff(starts, append=len(order)).clip(max=MAX_COUNT)
    )
    report = scatter(
        keys >> _HALF_BITS,
        keys=keys.astype(np.uint32),
        counts=counts.astype(np.uint16),
        places=np.minimum.reduceat(occurrences.places[order], starts).astype(np.uint16),
    )
    return report.append_column(
        "block", pa.array(np.full(len(report), block_id, np.int32))
    )


def _aggregate_key_reports(reports: pa.Table) -> pa.Table:
    reports = reports.sort_by("block")
    keys = gather(reports, "keys", np.uint32)
    block_ids = reports["block"].to_numpy()[
        segment_ids(element_counts(reports, "keys", np.uint32))
    ]
    indexed_keys = np.sort(
        keys.astype(np.uint64) << _HALF_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts = run_starts(indexed_keys >> _HALF_BITS)
    totals = np.add.reduceat(
        gather(reports, "counts", np.uint16)[order].astype(np.int64), starts
    )
    group_ids = segment_ids(np.diff(starts, append=len(order)))
    is_shared = totals[group_ids] > 1
    shared_indices = order[is_shared]
    group_ids = group_ids[is_shared]
    first_indices = order[starts[group_ids]]
    origins = (
        block_ids[first_indices].astype(np.int64) << 16
        | gather(reports, "places", np.uint16)[first_indices]
    )
    key_counts = scatter(
        block_ids[shared_indices],
        keys=keys[shared_indices],
        counts=totals[group_ids].clip(max=MAX_COUNT).astype(np.uint16),
        homes=mix64(origins).astype(np.uint32),
    )
    bucket_ids = np.full(len(key_counts), reports["to"][0].as_py(), np.int32)
    return key_counts.append_column("bucket", pa.array(bucket_ids))


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])


class KeyCounter:
    """Counts the keys that ``find`` extracts from each block's texts and materializes the result.

    Each block has the columns of :class:`DocumentBlocks` and is sorted by ``doc_id``.
    """

    def __init__(
        self,
        blocks: DocumentBlocks,
        find: Callable[[pa.ChunkedArray], KeyOccurrences],
        workspace: Workspace,
    ):
        self._rows = blocks.rows
        self._buckets = buckets = blocks.count

        def count_block_keys(block: pa.Table) -> pa.Table:
            return _build_key_report(
                find(_sort_block(block)["text"]), block["block"][0].as_py(), buckets
            )

        base_schema = "to int, keys binary, counts binary"
        reports = map_groups(
            self._rows,
            "block",
            count_block_keys,
            f"{base_schema}, places binary, block int",
        )
        key_counts = map_groups(
            reports,
            "to",
            _aggregate_key_reports,
            f"{base_schema}, homes binary, bucket int",
        )
        self._answers = workspace.save(key_counts)

    def map_blocks(
        self, func: Callable[[pa.Table, SharedKeys], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its :class:`SharedKeys` lookup table."""
        buckets = self._buckets

        def apply_to_block(block: pa.Table, key_counts: pa.Table) -> pa.Table:
            return func(_sort_block(block), SharedKeys(key_counts, buckets))

        cogrouped = self._rows.groupBy("block").cogroup(self._answers.groupBy("to"))
        return cogrouped.applyInArrow(apply_to_block, schema)
