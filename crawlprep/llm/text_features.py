"""Language-agnostic text features for quality scoring."""

import string
import zlib

import numpy as np
import pyarrow as pa

from crawlprep.llm.arrays import segment_ids, value_counts
from crawlprep.llm.batches import binary_parts
from crawlprep.llm.words import split_words

# Byte categories. The fraction of a text's bytes in each category is a feature.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r\v\f",
    "line_break": "\n",
    "full_stop": ".",
    "exclamation": "!?",
    "comma": ",;:",
    "separator": "|/\\_-=",
    "symbol": "#$%&*+<>@[]^`{}~",
}
_KIND_OF_BYTE = np.full(256, len(_BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _KIND_OF_BYTE[list(_members.encode())] = _kind

FEATURES = (
    *(f"{kind}_share" for kind in (*_BYTE_KINDS, "other_byte")),
    "words",
    "bytes_per_word",
    "distinct_word_share",
    "top_word_share",
    "stuttered_word_share",
    "repeated_pair_share",
    "words_per_line",
    "repeated_line_share",
    "unfinished_line_share",
    "compressed_share",
)


def _compute_line_features(text: bytes) -> tuple[int, float, float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    unterminated_bytes = sum(len(line) for line in lines if line[-1] not in b'.!?"')
    total_bytes = sum(map(len, lines))
    duplicate_bytes = total_bytes - sum(map(len, set(lines)))
    return (
        len(lines),
        duplicate_bytes / max(total_bytes, 1),
        unterminated_bytes / max(total_bytes, 1),
    )


def _count_distinct_per_text(
    text: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys, counts = value_counts(
        text.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    )
    text_ids = (keys >> np.uint64(40)).astype(np.int64)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, minlength=texts), max_counts


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text in a binary column.

    Texts are never truncated. An empty text produces a row of zeros.
    """
    n_texts = len(texts)
    n_kinds = len(_BYTE_KINDS) + 1
    data, offsets = binary_parts(texts)
    sizes = np.diff(offsets)
    bin_ids = segment_ids(sizes) * n_kinds + _KIND_OF_BYTE[data]
    byte_counts = np.bincount(bin_ids, minlength=n_texts * n_kinds).reshape(
        n_texts, n_kinds
    )

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_ids = segment_ids(n_words)
    hashes = words.hashes[words.codes]
    distinct_words, top_word_counts = _count_distinct_per_text(
        text_ids, hashes, n_texts
    )
    same_text = text_ids[1:] == text_ids[:-1]
    adjacent_repeats = np.bincount(
        text_ids[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=n_texts
    )
    bigrams = hashes[1:] * np.uint64(3) + hashes[:-1]
    distinct_bigrams, _ = _count_distinct_per_text(
        text_ids[1:][same_text], bigrams[same_text], n_texts
    )

    raw_texts = texts.to_pylist()
    n_lines, duplicate_line_share, unterminated_share = (
        np.array(list(map(_compute_line_features, raw_texts))).reshape(-1, 3).T
    )
    compressed_sizes = np.array(
        [len(zlib.compress(text, 1)) if text else 0 for text in raw_texts]
    )
    per_byte = 1 / np.maximum(sizes, 1)
    per_word = 1 / np.maximum(n_words, 1)
    return np.column_stack(
        [
            byte_counts * per_byte[:, None],
            n_words,
            sizes * per_word,
            distinct_words * per_word,
            top_word_counts * per_word,
            adjacent_repeats * per_word,
            (np.maximum(n_words - 1, 0) - distinct_bigrams) * per_word,
            n_words / np.maximum(n_lines, 1),
            duplicate_line_share,
            unterminated_share,
            compressed_sizes * per_byte,
        ]
    )
