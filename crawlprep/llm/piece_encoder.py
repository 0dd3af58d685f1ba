"""A caching wrapper around the ``tokenizers`` library that encodes each distinct word only once.

A byte-level pre-tokenizer never merges whitespace with the preceding visible character, or a
punctuation mark with the preceding letter. Splitting texts at those positions therefore gives the
same ids as encoding them whole, and most of the resulting pieces are cache hits.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from crawlprep.llm.arrays import offsets_of
from crawlprep.llm.batches import binary_column, binary_parts, chunk_slices

# Once the cache exceeds this many pieces, the newer half is evicted.
MAX_CACHED_PIECES = 3 * 2**19

_IDS_TYPE = pa.large_list(pa.uint32())
_JOINED_BYTES = 2**11
_BYTES_PER_CALL = 2**17


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_class(b" \n")
_MAY_START_PIECE = _byte_class(b" \n.,;:!?").tobytes()
_LETTER = _byte_class(string.ascii_letters.encode())
_VISIBLE_ASCII = _byte_class(bytes(range(0x21, 0x7F)))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_BE_WIDE_SPACE = _byte_class(b"\x80\x81\x9a\xa0\xc2")


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character just before each position is definitely not whitespace."""
    prev_bytes = data[positions - 1]
    is_multibyte_non_space = (prev_bytes >= 0x80) & ~_MAY_BE_WIDE_SPACE[
        data.take(positions - 2, mode="clip")
    ]
    return _VISIBLE_ASCII[prev_bytes] | is_multibyte_non_space


def _supports_splitting(description: dict) -> bool:
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not description["normalizer"]
        and all(token["special"] for token in description["added_tokens"])
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    )


class PieceEncoder:
    """A caching tokenizer loaded from its JSON ``description``.

    Tokenizers that are not byte-level fall back to encoding whole texts. No special tokens are
    added, and special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, description: str, remembered_pieces: int = MAX_CACHED_PIECES):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        self._cuts = _supports_splitting(json.loads(self._tokenizer.to_str()))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._limit = remembered_pieces
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text in a binary array of non-null, valid UTF-8."""
        data, offsets = binary_parts(texts)
        if not self._cuts or not len(data):
            return self._one_by_one(texts)
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_MAY_START_PIECE), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = _LETTER[data[candidates - 1]]
        remaining = candidates[~is_boundary[candidates]]
        is_boundary[remaining] = _SPACE[data[remaining]] & _follows_non_whitespace(
            data, remaining
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._remembered(binary_column(data, boundaries))
        first_pieces = boundaries.searchsorted(offsets)
        return pa.LargeListArray.from_arrays(ids.offsets.take(first_pieces), ids.values)

    def _remembered(self, pieces: pa.Array) -> pa.LargeListArray:
        cached_pieces = self._pieces
        cached_ids = self._ids
        if len(cached_pieces) > self._limit:
            cached_pieces = cached_pieces[: self._limit // 2]
            cached_ids = cached_ids[: self._limit // 2]
        indices = pc.index_in(pieces, cached_pieces).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            new_pieces = pieces.take(misses).dictionary_encode()
            indices[misses] = len(cached_pieces) + new_pieces.indices.to_numpy()
            cached_ids = pa.concat_arrays(
                [cached_ids, self._encode_new(new_pieces.dictionary)]
            )
            cached_pieces = pa.concat_arrays([cached_pieces, new_pieces.dictionary])
        self._pieces, self._ids = cached_pieces, cached_ids
        return cached_ids.take(indices)

    def _encode_new(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode uncached pieces.

        Pieces that start with a space and end with a visible character can safely be concatenated
        before encoding, which is faster.
        """
        data, offsets = binary_parts(pieces)
        can_concat = (data[offsets[:-1]] == ord(" ")) & _follows_non_whitespace(
            data, offsets[1:]
        )
        words = pieces.filter(can_concat)
        data, offsets = binary_parts(words)
        starts = [chunk.start for chunk in chunk_slices(words, _JOINED_BYTES)]
        ids = self._one_by_one(
            binary_column(data, offsets[[*starts, len(words)]])
        ).values
        id_offsets = offsets_of(self._token_bytes[ids.to_numpy()]).searchsorted(offsets)
        encoded = pa.LargeListArray.from_arrays(id_offsets, ids), self._one_by_one(
            pieces.filter(~can_concat)
        )
        input_order = (
            np.where(
                can_concat, np.cumsum(can_concat), len(words) + np.cumsum(~can_concat)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(input_order)

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for chunk in chunk_slices(texts, _BYTES_PER_CALL):
            strings = [text.decode() for text in texts[chunk].to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lengths.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
        return pa.LargeListArray.from_arrays(offsets_of(lengths), np.concatenate(ids))


@lru_cache(maxsize=1)
def shared_encoder(description: str) -> PieceEncoder:
    """Return the encoder shared by all tasks of a Python worker.

    Tokenizer parallelism is off by default because Spark allocates one core to the worker.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(description)
