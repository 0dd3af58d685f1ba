"""Exact per-language counts of all frequent phrases, using counting quotient filters.

The texts are read once and stored as dictionary-encoded blocks of a few megabytes: each block
holds its distinct words, and its texts as indices into them. Words that are frequent in their
language get an id, which is joined back to the blocks; a phrase with any other word cannot be
frequent.

Phrases are then counted one length at a time. Each shard of the ids counts its n-grams in a
filter and partitions it by key prefix. Filters with the same prefix are merged, and split again
if necessary, until each task has the complete counts for its keys. A Bloom filter of the frequent
(n-1)-grams lets the shards prune most n-grams that cannot be frequent.

A phrase takes one entry per shard regardless of its frequency, and the permuted keys are evenly
distributed, so no stage has a hot key. Neither words nor phrases are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlprep.llm.arrays import mix64, offsets_of, segment_ids
from crawlprep.llm.batches import (
    CHUNK_BYTES,
    binary_column,
    binary_parts,
    chunk_slices,
    map_batches,
    map_groups,
)
from crawlprep.llm.bloom import build_bloom_filter, might_contain
from crawlprep.llm.columns import text_bytes
from crawlprep.llm.packing import gather
from crawlprep.llm.quotient_filter import (
    Entries,
    KeyLayout,
    QuotientFilter,
    cut,
    merge_filters,
)
from crawlprep.llm.words import word_spans
from crawlprep.operators.joins import lookup_join
from crawlprep.operators.ordered import scan_groups, total
from crawlprep.storage.workspace import Workspace

UNKNOWN_LANGUAGE = "und"
# Bytes per word id. A phrase is encoded as its concatenated big-endian word ids.
ID_BYTES = 4

# Piece delimiters end a text segment, which phrases never span; word delimiters only end a word.
_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"
_IS_PIECE_DELIMITER = bytes(byte in _PIECE_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    byte not in _PIECE_DELIMITERS + _WORD_DELIMITERS for byte in range(256)
)

_CODES_PER_ROW, _IDS_PER_ROW = 2**12, 2**8
_MIN_ID_BITS = 16
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "number": pa.int32(),
        "lang": pa.binary(),
        "word": pa.binary(),
        "count": pa.int64(),
        "codes": pa.binary(),
    }
)
_FILTER_SCHEMA = pa.schema(
    {"source": pa.int64(), "prefix": pa.int64(), "filter": pa.binary()}
)


class SizingConfig(NamedTuple):
    """Partition sizing settings, which do not affect the counts.

    A block holds about ``block_bytes`` of text. Each shard and each filter merge covers the
    n-grams of at most about ``shard_words`` words. A filter is split by at most ``cut_bits``
    prefix bits per shuffle, so that its partitions stay much larger than the per-row overhead.
    """

    block_bytes: int = CHUNK_BYTES
    shard_words: int = 2**21
    cut_bits: int = 9


class PhraseCounts(NamedTuple):
    """Materialized tables of frequent words, frequent phrases and per-language word totals.

    ``words`` has ``phrase``, ``count``, ``lang`` and ``word`` (bytes). ``phrases`` has ``phrase``
    and ``count``; ids are unique across languages. ``languages`` has ``lang`` and word count ``n``.
    """

    words: DataFrame
    phrases: DataFrame
    languages: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    workspace: Workspace,
    sizing: SizingConfig = SizingConfig(),
) -> PhraseCounts:
    """Count phrases of 2 to ``max_words`` words with ``min_count`` or more hits in a ``lang``."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts = docs.select(lang.alias("lang"), text_bytes().alias("text"))
    tokenize = partial(_tokenize_blocks, block_bytes=sizing.block_bytes)
    blocks = workspace.save(
        map_batches(texts, tokenize, from_arrow_schema(_BLOCK_SCHEMA))
    )

    # Aggregate each language's rare words into a single row with a null word.
    total_count = F.sum("count").alias("count")
    word_counts = blocks.dropna(subset="word").groupBy("lang", "word").agg(total_count)
    frequent_word = F.when(F.col("count") >= min_count, F.col("word")).alias("word")
    word_counts = workspace.save(
        word_counts.groupBy("lang", frequent_word).agg(total_count)
    )
    n_ids, n_words = word_counts.agg(
        F.count("word"), F.zeroifnull(F.sum("count"))
    ).first()
    if n_ids >= 256**ID_BYTES:
        raise ValueError(
            f"{n_ids} frequent words are more than ids can number; raise min_count"
        )
    words = _assign_word_ids(word_counts.dropna(subset="word"), workspace)
    id_rows = workspace.save(_encode_blocks(blocks, words, max_words))
    workspace.discard(blocks)

    ngram_dfs = []
    id_bits = max(_MIN_ID_BITS, n_ids.bit_length())
    for length in range(2, max_words + 1):
        bloom = (
            build_bloom_filter(ngram_dfs[-1], ngram_dfs[-1].count())
            if ngram_dfs
            else None
        )
        bloom = docs.sparkSession.sparkContext.broadcast(bloom)
        layout = KeyLayout(length, id_bits)
        ngram_dfs.append(
            workspace.save(
                _count_frequent_ngrams(
                    id_rows, layout, bloom, min_count, n_words, sizing
                )
            )
        )
        bloom.destroy()
    workspace.discard(id_rows)

    phrase = F.unhex(F.lpad(F.hex("word_id"), 2 * ID_BYTES, "0")).alias("phrase")
    return PhraseCounts(
        words.select(phrase, "count", "lang", "word"),
        reduce(DataFrame.union, ngram_dfs).drop("key"),
        word_counts.groupBy("lang").agg(F.sum("count").alias("n")),
    )


def _assign_word_ids(words: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a sequential ``word_id`` column, starting at 1."""
    ordinal = {"before": total(F.lit(1))}
    single_group = words.withColumn("all", F.lit(0))
    numbered = scan_groups(
        single_group, ["all"], ["lang", "word"], earlier=ordinal, workspace=workspace
    )
    return workspace.save(
        numbered.select(*words.columns, (F.col("before") + 1).alias("word_id"))
    )


def _encode_blocks(blocks: DataFrame, words: DataFrame, max_words: int) -> DataFrame:
    join_key = F.concat("word", F.lit(b" "), "lang").alias("key")
    block_words = blocks.dropna(subset="word").select("block", "number", join_key)
    ids = lookup_join(
        block_words, words.select(join_key, "word_id"), "key", "inner"
    ).drop("key")
    codes = blocks.dropna(subset="codes").select("block", "number", "codes")
    combined = ids.unionByName(codes, allowMissingColumns=True)
    return map_groups(
        combined, "block", partial(_build_id_rows, overlap=max_words - 1), "ids binary"
    )


def _count_frequent_ngrams(
    id_rows: DataFrame,
    layout: KeyLayout,
    bloom: Broadcast,
    min_count: int,
    n_words: int,
    sizing: SizingConfig,
) -> DataFrame:
    """Return the ``phrase``, hash ``key`` and ``count`` of the frequent n-grams of one length."""
    total_bits = (n_words // sizing.shard_words).bit_length()
    n_shuffles = max(1, math.ceil(total_bits / sizing.cut_bits))
    split_bits = [(total_bits + shuffle) // n_shuffles for shuffle in range(n_shuffles)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            layout.permute(_candidate_ngrams(batch, layout.length, bloom.value))
            for batch in batches
        )
        for shard_id, shard in enumerate(
            _count_in_shards(keys, sizing.shard_words), _task_id_offset()
        ):
            partitions = cut(shard, layout.head_bits, layout.tail_bits, split_bits[0])
            yield from _serialize_filters(shard_id, partitions).to_batches()

    schema = from_arrow_schema(_FILTER_SCHEMA)
    filters = map_batches(id_rows, count_partition, schema)
    for stage, prefix_bits in enumerate(split_bits[1:], 1):
        # Salt each prefix into one merge group per partition it will eventually be split into.
        salt = F.pmod(F.xxhash64("source"), F.lit(2 ** sum(split_bits[stage:])))
        merge = partial(_merge_and_split_filters, prefix_bits=prefix_bits)
        salted = filters.withColumn("source", salt)
        filters = map_groups(salted, ["prefix", "source"], merge, schema)
    extract = partial(_extract_frequent_phrases, layout=layout, min_count=min_count)
    return map_groups(filters, "prefix", extract, "phrase binary, key long, count long")


def _task_id_offset() -> int:
    """Return the first block or shard id in the current task's id range."""
    return TaskContext.get().partitionId() << 32


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row per distinct word, followed by rows of its ``codes``.

    A code is twice the word's dictionary index, plus one if the word starts a piece.
    """
    chunks = (
        batch[span]
        for batch in batches
        for span in chunk_slices(batch["text"], block_bytes)
    )
    for block, chunk in enumerate(chunks, _task_id_offset()):
        data, offsets = binary_parts(chunk["text"])
        lowered = data.tobytes().lower()
        in_word = np.frombuffer(lowered.translate(_IS_WORD_BYTE), bool)
        starts, ends = word_spans(in_word, offsets)
        first_words = starts.searchsorted(offsets)
        delimiters = np.flatnonzero(
            np.frombuffer(lowered.translate(_IS_PIECE_DELIMITER), bool)
        )
        is_piece_start = np.zeros(len(starts) + 1, np.uint32)
        is_piece_start[starts.searchsorted(delimiters)] = is_piece_start[
            first_words
        ] = 1

        word_bytes = np.frombuffer(
            lowered.translate(None, _PIECE_DELIMITERS + _WORD_DELIMITERS), np.uint8
        )
        tokens = binary_column(
            word_bytes, offsets_of(ends - starts)
        ).dictionary_encode()
        languages = chunk["lang"].dictionary_encode()
        lang_indices = languages.indices.to_numpy().astype(np.int64)[
            segment_ids(np.diff(first_words))
        ]
        words = pa.array(
            lang_indices << 32 | tokens.indices.to_numpy()
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy()
        word_indices = words.indices.to_numpy()
        yield _build_block_batch(
            block,
            lang=languages.dictionary.take(distinct >> 32),
            word=tokens.dictionary.take(distinct & 0xFFFFFFFF),
            count=pa.array(np.bincount(word_indices)),
        )
        codes = 2 * word_indices.astype(np.uint32) + is_piece_start[:-1]
        row_offsets = np.append(np.arange(0, len(codes), _CODES_PER_ROW), len(codes))
        yield _build_block_batch(block, codes=binary_column(codes, row_offsets))


def _build_block_batch(block: int, **columns: pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns |= {
        "block": np.full(n_rows, block),
        "number": np.arange(n_rows, dtype=np.int32),
    }
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _BLOCK_SCHEMA
    ]
    return pa.record_batch(arrays, _BLOCK_SCHEMA)


def _build_id_rows(block: pa.Table, overlap: int) -> pa.Table:
    """Encode a block as fixed-length rows of word ids, with 0 for rare words and between pieces.

    Each row also includes the first ``overlap`` ids of the next, so rows can be counted
    independently.
    """
    word_rows, code_rows = (
        block.filter(pc.is_valid(block[name])) for name in ("word_id", "codes")
    )
    codes = gather(code_rows.sort_by("number"), "codes", np.uint32)
    id_lookup = np.zeros(codes.max() // 2 + 1, np.uint32)
    id_lookup[word_rows["number"].to_numpy()] = word_rows["word_id"].to_numpy()
    ids = np.insert(id_lookup[codes // 2], np.flatnonzero(codes % 2), 0)
    padded = np.pad(ids, (0, -len(ids) % _IDS_PER_ROW + overlap))
    rows = sliding_window_view(padded, _IDS_PER_ROW + overlap)[::_IDS_PER_ROW]
    return pa.table(
        {"ids": binary_column(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])}
    )


def _hash_ngrams(ids: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, word_ids: mix64(acc + word_ids), ids[1:], mix64(ids[0])
    ).view(np.int64)


def _candidate_ngrams(
    batch: pa.RecordBatch, length: int, bloom: np.ndarray | None
) -> list[np.ndarray]:
    """Return the n-grams whose two (n-1)-grams may be frequent, as one id array per position."""
    rows = gather(batch, "ids", np.uint32).reshape(len(batch), -1)
    is_valid_start = np.zeros(rows.shape, bool)
    word_masks = (
        rows[:, offset : offset + _IDS_PER_ROW] > 0 for offset in range(length)
    )
    is_valid_start[:, :_IDS_PER_ROW] = reduce(np.logical_and, word_masks)
    starts = np.flatnonzero(is_valid_start)
    for shift in (0, 1) if bloom is not None else ():
        sub_ngrams = [
            rows.take(starts + offset) for offset in range(shift, shift + length - 1)
        ]
        starts = starts[might_contain(bloom, _hash_ngrams(sub_ngrams))]
    return [rows.take(starts + offset) for offset in range(length)]


def _count_in_shards(
    keys: Iterator[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[Entries]:
    """Count (head, tail) keys, flushing a shard whenever at least ``size // 2`` are buffered."""

    def flush(chunks: list[tuple[np.ndarray, np.ndarray]]) -> Entries:
        heads, tails = map(np.concatenate, zip(*chunks))
        chunks.clear()
        return Entries.summed(heads, tails, np.ones(len(heads), np.int64))

    buffer = []
    for chunk in keys:
        buffer.append(chunk)
        if sum(len(heads) for heads, _ in buffer) >= size // 2:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _serialize_filters(
    source: int, partitions: Iterator[tuple[int, QuotientFilter]]
) -> pa.Table:
    rows = [
        {"source": source, "prefix": prefix, "filter": part.to_bytes()}
        for prefix, part in partitions
    ]
    return pa.Table.from_pylist(rows, _FILTER_SCHEMA)


def _merged(rows: pa.Table) -> tuple[Entries, QuotientFilter]:
    """Return the merged entries of all filters, and the first filter for its key bit widths."""
    filters = (
        QuotientFilter.from_bytes(serialized.as_py()) for serialized in rows["filter"]
    )
    first = next(filters)
    return merge_filters(chain([first], filters)), first


def _merge_and_split_filters(rows: pa.Table, prefix_bits: int) -> pa.Table:
    (entries, template), base_prefix = (
        _merged(rows),
        rows["prefix"][0].as_py() << prefix_bits,
    )
    partitions = cut(entries, template.head_bits, template.tail_bits, prefix_bits)
    return _serialize_filters(
        rows["source"][0].as_py(),
        ((base_prefix | prefix, part) for prefix, part in partitions),
    )


def _extract_frequent_phrases(
    rows: pa.Table, layout: KeyLayout, min_count: int
) -> pa.Table:
    entries, template = _merged(rows)
    heads, tails, counts = (column[entries.counts >= min_count] for column in entries)
    ids = layout.restore(
        np.uint64(rows["prefix"][0].as_py() << template.head_bits) | heads, tails
    )
    packed = np.column_stack(ids).astype(f">u{ID_BYTES}").ravel()
    phrases = binary_column(packed, np.arange(len(counts) + 1) * layout.length)
    return pa.table({"phrase": phrases, "key": _hash_ngrams(ids), "count": counts})
