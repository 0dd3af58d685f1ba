"""Byte-level BPE that replays the merges over all distinct words in a chunk of the corpus.

The words are concatenated into a linked list of symbols. An inverted index maps each merge to
the positions where its pair occurs. Merges are popped in rank order and applied at all of those
positions at once, and only the pairs adjacent to a merged symbol are reindexed. The result is
the same as merging each word separately, lowest rank first, with ties going to the leftmost pair.
"""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlprep.llm.arrays import offsets_of, segment_ids, run_starts
from crawlprep.llm.batches import (
    binary_column,
    binary_parts,
    chunk_slices,
    with_computed_columns,
)
from crawlprep.llm.columns import text_bytes

# The pre-tokenization pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per merge replay. Pre-tokenization and output assembly use smaller chunks.
REPLAY_BYTES = 8 * 2**20
_SPLIT_BYTES = 2**20

_ID = np.dtype("<u4")
_NO_RANK = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id (which is also the merge rank) and the pairs that merge into them."""

    tokens: pa.Array
    pattern: str
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    feeds_earlier_merge: np.ndarray

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        vocab_size = max(tokens_by_id) + 1
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, rank = np.array(sorted(merges), np.int64).reshape(-1, 3).T
        feeds_earlier = np.zeros(vocab_size, bool)
        feeds_earlier[left[left > rank]] = feeds_earlier[right[right > rank]] = True
        return cls(
            tokens=pa.array(
                [tokens_by_id.get(token_id) for token_id in range(vocab_size)],
                pa.binary(),
            ),
            pattern=pattern,
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys=np.append(left * vocab_size + right, vocab_size * vocab_size),
            pair_ranks=np.append(rank, _NO_RANK).astype(np.int32),
            feeds_earlier_merge=feeds_earlier,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            row.value.split()
            for row in spark.read.text(path).collect()
            if row.value.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or -1 if there is none."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_RANK
        )


class _MergeReplay:
    """The state of one merge replay. ``pending[p]`` is the rank of the pair starting at ``p``."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.offsets = binary_parts(words)
        self.vocabulary = vocabulary
        self.word = segment_ids(np.diff(self.offsets))
        self.symbol = vocabulary.byte_ids[data]
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = _NO_RANK
        self.pending = np.full(len(data), _NO_RANK, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []

        whole_word_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NO_RANK).to_numpy()
        )
        is_token = whole_word_ids != _NO_RANK
        self.symbol[is_token[self.word]] = _NO_RANK
        self.symbol[self.offsets[:-1][is_token]] = whole_word_ids[is_token]
        self._index_pairs(np.flatnonzero(~is_token[self.word]).astype(np.int32))

    def run(self) -> pa.Array:
        """Apply all merges and return the token ids of each word as a binary column."""
        while self.queue:
            self._merge(heapq.heappop(self.queue))
        is_active = self.symbol != _NO_RANK
        return binary_column(
            self.symbol[is_active].astype(_ID), offsets_of(is_active)[self.offsets]
        )

    def _enter(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            self.index[rank] = []
            heapq.heappush(self.queue, rank)
        self.index[rank].append(positions)

    def _index_pairs(self, positions: np.ndarray) -> None:
        self.pending[positions] = _NO_RANK
        positions = positions[self.after[positions] != _NO_RANK]
        ranks = self.vocabulary.rank_of(
            self.symbol[positions], self.symbol[self.after[positions]]
        )
        self.pending[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = run_starts(ranks)
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank != _NO_RANK:
                self._enter(rank, positions[start:end])

    def _merge(self, rank: int) -> None:
        positions = np.concatenate(self.index.pop(rank))
        positions = np.sort(positions[self.pending[positions] == rank])
        if not len(positions):
            return
        positions = self._due(rank, positions[run_starts(positions)])
        right_pos = self.after[positions]
        next_pos = self.after[right_pos]
        self.symbol[positions] = rank
        self.symbol[right_pos] = self.pending[right_pos] = _NO_RANK
        self.after[positions] = next_pos
        self.before[next_pos[next_pos != _NO_RANK]] = positions[next_pos != _NO_RANK]
        prev_pos = self.before[positions]
        self._index_pairs(np.concatenate([prev_pos[prev_pos != _NO_RANK], positions]))

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the subset of a pair's sorted positions to merge in this step."""
        if self.vocabulary.feeds_earlier_merge[rank]:
            # The new token may enable a lower-ranked merge, so merge only one pair per word.
            leftmost = run_starts(self.word[positions])
            if len(leftmost) < len(positions):
                self._enter(rank, np.delete(positions, leftmost))
            return positions[leftmost]
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - chain_start) % 2 == 0]


def _concat_parts(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a column whose row ``i`` concatenates ``parts[indices[offsets[i]:offsets[i + 1]]]``."""
    data, part_offsets = binary_parts(parts.take(indices))
    return binary_column(data, part_offsets[offsets])


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Return the packed token ids of each text in a binary column."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    word_chunks, word_counts = [], []
    for chunk in chunk_slices(texts, _SPLIT_BYTES):
        words_per_text = [
            pretokenize(text.decode(errors="replace"))
            for text in texts[chunk].to_pylist()
        ]
        word_chunks.append(
            pa.array(list(chain.from_iterable(words_per_text)), pa.string())
        )
        word_counts.append(list(map(len, words_per_text)))
    if not any(map(len, word_chunks)):
        return pa.array([b""] * len(texts), pa.binary())
    dict_array = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    del word_chunks
    ids_per_word = _MergeReplay(
        vocabulary, dict_array.dictionary.cast(pa.binary())
    ).run()
    word_indices = dict_array.indices.to_numpy()
    start = 0
    encoded = []
    for offsets in map(offsets_of, word_counts):
        encoded.append(
            _concat_parts(
                ids_per_word, word_indices[start : start + offsets[-1]], offsets
            )
        )
        start += offsets[-1]
    return pa.concat_arrays(encoded)


def decode_ids(vocabulary: Vocabulary, packed_ids: pa.Array) -> pa.Array:
    """Decode each value in a column of packed token ids to bytes."""
    data, offsets = binary_parts(packed_ids)
    if (offsets % _ID.itemsize).any():
        raise ValueError("Packed token ids must have four bytes each")
    ids = data.view(_ID)
    in_vocab = vocabulary.tokens.is_valid().to_numpy(zero_copy_only=False)
    if len(ids) and (ids.max() >= len(in_vocab) or not in_vocab[ids].all()):
        raise ValueError("A token id is not in the vocabulary")
    return _concat_parts(vocabulary.tokens, ids, offsets // _ID.itemsize)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, and_decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Each match of the split pattern is encoded separately, and there are no special tokens. Null
    and empty texts produce no ids. Invalid UTF-8 is replaced with U+FFFD. A row's ids depend only
    on its text, and there is no shuffle. ``and_decode`` also adds the output of :func:`decode`,
    in the same Python worker. Texts are never truncated, and an empty input gives an empty output.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(vocab_broadcast.value, texts)
        return [ids, decode_ids(vocab_broadcast.value, ids)] if and_decode else [ids]

    schema = "token_ids binary, decoded binary" if and_decode else "token_ids binary"
    encoded_df = with_computed_columns(
        docs, [text_bytes()], lambda: encode_batch, schema, REPLAY_BYTES
    )
    return encoded_df.withColumn(
        "n_tokens", (F.length("token_ids") / _ID.itemsize).cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. Null decodes to empty; unknown ids raise."""
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [decode_ids(vocab_broadcast.value, ids)]

    ids = F.coalesce("token_ids", F.lit(b""))
    return with_computed_columns(df, [ids], lambda: decode_batch, "decoded binary")
