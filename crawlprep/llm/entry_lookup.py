"""Sum language model entries over each text's keys, using a join on packed arrays.

A text has about as many lookup keys as words, so a join with one row per key costs more than the
rest of scoring combined. Instead, each block of texts deduplicates its keys, sends them to the
buckets that hold the matching ranges of entries, and receives the values in request order. This
limits skew, since even a hot key reaches its bucket only once per block. Keys go directly from the
task that extracts them into the shuffle and are never materialized in a table.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.llm.arrays import (
    argsort_hashes,
    hash_bucket,
    mix64,
    offsets_of,
    segment_ids,
    run_starts,
)
from crawlprep.llm.batches import binary_column, chunk_slices, map_batches, map_groups
from crawlprep.llm.packing import element_counts, gather, scatter

# Approximate number of keys per block of texts, and of keys and entries per bucket.
BLOCK_KEYS = 2**20

# Per-text aggregates: SHA-256 digest, token count, number of tokens with an entry, the sum of
# log10(count + 1) over those tokens, and the total lift of all keys.
TEXT_SUMS_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("n_tokens", "i8"),
        ("known", "i8"),
        ("logs", "f8"),
        ("lift", "f8"),
    ]
)
_SUMS_SCHEMA = "digest binary, n_tokens long, known long, logs double, lift double"

# The high bytes of sorted keys repeat, so they compress well in a separate column.
_KEY_PARTS_DTYPE = np.dtype([("low", "V6"), ("high", "V2")])

# A block's layout holds its rows and, for each sorted key, the source row index and a bit set when
# the key differs from the previous one. It is shuffled with the requests so that responses can be
# mapped back to rows.
_LAYOUT_COLUMNS = "rows", "holders", "firsts"
_LAYOUT_SCHEMA = ", ".join(f"{name} binary" for name in _LAYOUT_COLUMNS)

KeyFinder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _rebatch_by_key_count(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about :data:`BLOCK_KEYS` keys in ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        keys, target_bytes = batch[column], 8 * BLOCK_KEYS
        is_packed = not pa.types.is_integer(keys.type)
        for row_slice in (
            chunk_slices(keys, target_bytes // 4) if is_packed else [slice(None)]
        ):
            buffer.append(batch[row_slice])
            buffered_bytes += (batch if is_packed else keys)[row_slice].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_entries(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_key_count(batches, "key"):
        keys, counts, lifts = (column.to_numpy() for column in block.columns)
        bucket_ids = hash_bucket(keys.view(np.uint64), buckets)
        yield from scatter(
            bucket_ids, keys=keys, counts=counts, lifts=lifts
        ).to_batches()


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], find: KeyFinder, buckets: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        _rebatch_by_key_count(find(batches), "keys"), first_block_id
    ):
        rows = gather(block, "sums", TEXT_SUMS_DTYPE)
        keys = gather(block, "keys", np.uint64)
        sort_order = argsort_hashes(keys)
        keys = keys[sort_order]
        starts = run_starts(keys)
        distinct_keys = keys[starts]
        key_parts = distinct_keys.view(_KEY_PARTS_DTYPE)
        requests = scatter(
            hash_bucket(distinct_keys, buckets),
            low=key_parts["low"],
            high=key_parts["high"],
        )
        requests = requests.append_column(
            "block", pa.array(np.full(len(requests), block_id))
        )
        for name in _LAYOUT_COLUMNS:
            requests = requests.append_column(
                name, pa.repeat(pa.scalar(b""), len(requests))
            )
        yield from requests.to_batches()

        row_indices = segment_ids(element_counts(block, "keys", np.uint64))
        is_first = np.zeros(len(keys), bool)
        is_first[starts] = True
        layout = (
            rows,
            row_indices.astype(np.min_scalar_type(len(rows)))[sort_order],
            np.packbits(is_first),
        )
        layout_cols = {
            n: binary_column(array, [0, len(array)])
            for n, array in zip(_LAYOUT_COLUMNS, layout)
        }
        name = np.array([block_id])
        layout_bucket = hash_bucket(mix64(name), buckets).astype(np.int32)
        yield pa.record_batch(
            {
                "to": layout_bucket,
                "low": [b""],
                "high": [b""],
                "block": name,
                **layout_cols,
            }
        )


def _answers(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up the counts and lifts for each request's keys, defaulting to 0 for missing keys."""
    entry_index = pd.Index(gather(entries, "keys", np.int64))
    offsets = offsets_of(element_counts(requests, "low", _KEY_PARTS_DTYPE["low"]))
    keys = np.empty(offsets[-1], _KEY_PARTS_DTYPE)
    for name in _KEY_PARTS_DTYPE.names:
        keys[name] = gather(requests, name, _KEY_PARTS_DTYPE[name])
    entry_positions = entry_index.get_indexer(keys.view(np.int64))
    requests = requests.drop_columns(_KEY_PARTS_DTYPE.names)
    for name, dtype in (("counts", np.int64), ("lifts", np.float64)):
        values = np.append(gather(entries, name, dtype), dtype(0))
        requests = requests.append_column(
            name, binary_column(values[entry_positions], offsets)
        )
    return requests


def _aggregate_text_sums(block: pa.Table) -> pa.Table:
    responses = block.select(["to", "counts", "lifts"]).sort_by("to")
    rows = gather(block, "rows", TEXT_SUMS_DTYPE)
    row_indices = gather(block, "holders", np.min_scalar_type(len(rows)))
    is_first = np.unpackbits(gather(block, "firsts", np.uint8), count=len(row_indices))
    response_indices = np.cumsum(is_first, dtype=np.int64) - 1
    counts = gather(responses, "counts", np.int64)[response_indices]
    token_indices = np.flatnonzero(counts)
    known_counts = np.bincount(row_indices[token_indices], minlength=len(rows))
    log_sums = np.bincount(
        row_indices[token_indices], np.log10(counts[token_indices] + 1), len(rows)
    )
    lift_sums = np.bincount(
        row_indices, gather(responses, "lifts", np.float64)[response_indices], len(rows)
    )
    return pa.table(
        {
            "digest": binary_column(rows["digest"], np.arange(len(rows) + 1)),
            "n_tokens": rows["n_tokens"],
            "known": rows["known"] + known_counts,
            "logs": rows["logs"] + log_sums,
            "lift": rows["lift"] + lift_sums,
        }
    )


@contextmanager
def entry_sums(
    entries: DataFrame, n_entries: int, n_text_blocks: int
) -> Iterator[Callable[[DataFrame, KeyFinder], DataFrame]]:
    """Yield a function that adds the matching ``entries`` to the sums of each row of ``texts``.

    ``texts`` must have a ``digest`` column. ``find`` maps its batches to batches with ``sums`` (one
    :data:`TEXT_SUMS_DTYPE` record per text) and ``keys`` (packed 64-bit hashes not yet included in
    the sums). The result has one row per text, with the sum fields as columns. Buckets are sized
    for about ``n_text_blocks`` blocks per call. Entries are shuffled once and reused across calls.
    """
    buckets = n_text_blocks + n_entries // BLOCK_KEYS
    packed_entries = map_batches(
        entries.select(
            "key", F.when(F.col("is_token"), F.col("count")).otherwise(0), "lift"
        ),
        partial(_pack_entries, buckets=buckets),
        "to int, keys binary, counts binary, lifts binary",
    )
    packed_entries = (
        packed_entries.repartition("to").sortWithinPartitions("to").persist()
    )

    def lookup_sums(texts: DataFrame, find: KeyFinder) -> DataFrame:
        # Sort so that a retried task builds the same blocks regardless of input row order.
        texts = texts.sortWithinPartitions("digest")
        schema = f"to int, low binary, high binary, block long, {_LAYOUT_SCHEMA}"
        requests = map_batches(
            texts, partial(_build_lookup_requests, find=find, buckets=buckets), schema
        )
        cogrouped = requests.groupBy("to").cogroup(packed_entries.groupBy("to"))
        schema = f"to int, block long, {_LAYOUT_SCHEMA}, counts binary, lifts binary"
        responses = cogrouped.applyInArrow(_answers, schema)
        return map_groups(responses, "block", _aggregate_text_sums, _SUMS_SCHEMA)

    try:
        yield lookup_sums
    finally:
        packed_entries.unpersist()
