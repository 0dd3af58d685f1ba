"""Bloom filters of bounded size, built with Spark and queried with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlprep.operators.joins import FILTER_WORDS
from crawlprep.settings import eager_shuffle_cleanup

_KEYS_PER_WORD = 4
_SHIFTS = (0, 6, 12)


def build_bloom_filter(table: DataFrame, n_keys: int) -> np.ndarray:
    """Build a Bloom filter from the hashes in the ``key`` column.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    bits = np.zeros(min(FILTER_WORDS, 1 + n_keys // _KEYS_PER_WORD), np.int64)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright("key", shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    word_index = (
        F.pmod(F.shiftright("key", 18), F.lit(len(bits))).cast("int").alias("word")
    )
    words_df = table.groupBy(word_index).agg(
        F.bit_or(mask1.bitwiseOR(mask2).bitwiseOR(mask3))
    )
    with eager_shuffle_cleanup(table.sparkSession):
        word_indices, masks = words_df.toArrow().columns
    bits[word_indices.to_numpy()] = masks.to_numpy()
    return bits


def might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bits[(keys >> 18) % len(bits)]
    probe1, probe2, probe3 = (word >> (keys >> shift & 63) for shift in _SHIFTS)
    return (probe1 & probe2 & probe3 & 1).astype(bool)
