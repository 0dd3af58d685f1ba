"""Tokenize text on ASCII whitespace, lowercase A to Z, and hash each word to 64 bits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crawlprep.llm.arrays import mix64, offsets_of, concat_ranges, unaligned_uint64_view
from crawlprep.llm.batches import binary_column, binary_parts

_IS_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` have the hashes ``hashes[codes[offsets[i]:offsets[i + 1]]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize a binary column that has no nulls. Each distinct word is hashed once."""
    # Arrow lowercases the wrong bytes of a slice that was cast, so rebase the offsets to 0.
    lowercased = pc.ascii_lower(binary_column(*binary_parts(texts)).view(pa.string()))
    trimmed = pc.ascii_trim_whitespace(lowercased)
    has_words = pc.greater(pc.binary_length(trimmed), 0)
    word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
    word_counts = np.zeros(len(texts), np.int64)
    word_counts[has_words.to_numpy(zero_copy_only=False)] = pc.list_value_length(
        word_lists
    ).to_numpy()
    encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedTexts(hashes, encoded.indices.to_numpy(), offsets_of(word_counts))


def word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes, split at text boundaries."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte > continues_word[:-1]),
        np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and each text's offset into those hashes.

    This is several times faster than :func:`split_words` because it skips dictionary encoding.
    Hashing is vectorized over all words, in 8-byte chunks.
    """
    data, offsets = binary_parts(texts)
    lowercased = data.tobytes().lower()
    starts, ends = word_spans(
        np.frombuffer(lowercased.translate(_IS_IN_WORD), bool), offsets
    )
    uint64_view = unaligned_uint64_view(np.frombuffer(lowercased + bytes(8), np.uint8))
    lengths = ends - starts

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _PREFIX_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, extra_chunks)
    chunk_offset = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_index,
        hash_chunks(
            starts[word_index] + chunk_offset, lengths[word_index] - chunk_offset
        ),
    )
    return hashes, starts.searchsorted(offsets)
