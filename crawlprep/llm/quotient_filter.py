"""Exact n-gram counting with counting quotient filters (Pandey et al., 2017).

The word ids of an n-gram are packed into one integer, which is then permuted. The high bits of
the result (the quotient) select a slot, and the slot stores the other bits (the remainder).
Because the permutation is invertible and no bits are dropped, the filter has no false positives
and the n-grams can be recovered. Entries are stored in key order, so filters can be merged and
split like sorted lists.
"""

import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crawlprep.llm.arrays import mix64, offsets_of, concat_ranges, run_starts

MAX_LOAD_FACTOR = 0.95

# The multipliers are odd, so they are invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HEADER = struct.Struct("<BBBQ")


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


class KeyLayout:
    """Encoding of n-grams (``length`` ids of ``id_bits`` bits each) as keys of up to 128 bits.

    A key's ``head`` holds as many ids as fit in 64 bits, and its ``tail`` holds the rest.
    """

    def __init__(self, length: int, id_bits: int):
        self.length = length
        self._id_bits = id_bits
        self._head_ids = min(length, 64 // id_bits)
        self.head_bits = self._head_ids * id_bits
        self.tail_bits = length * id_bits - self.head_bits
        if self.tail_bits > 64:
            raise ValueError(f"{length} ids of {id_bits} bits do not fit a key")

    def permute(self, ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one id array per word as heads and tails. Every key bit is mixed into the head."""
        heads, tails = np.zeros((2, len(ids[0])), np.uint64)
        for position, column in enumerate(ids):
            packed = heads if position < self._head_ids else tails
            packed <<= np.uint64(self._id_bits)
            packed |= column.astype(np.uint64)
        return self._stirred(heads ^ self._key_of(tails), _MULTIPLIERS), tails

    def restore(self, heads: np.ndarray, tails: np.ndarray) -> list[np.ndarray]:
        """Decode heads and tails back into word ids, inverting :meth:`permute`."""
        inverses = [pow(multiplier, -1, 2**64) for multiplier in reversed(_MULTIPLIERS)]
        heads = self._stirred(heads, inverses) ^ self._key_of(tails)
        return [
            _low_bits(packed >> np.uint64(shift), self._id_bits)
            for packed, bits in ((heads, self.head_bits), (tails, self.tail_bits))
            for shift in reversed(range(0, bits, self._id_bits))
        ]

    def _key_of(self, tails: np.ndarray) -> np.ndarray:
        return _low_bits(mix64(tails), self.head_bits) if self.tail_bits else tails

    def _stirred(self, heads: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        # XORing the upper half into the lower half is its own inverse.
        shift = np.uint64((self.head_bits + 1) // 2)
        for multiplier in multipliers:
            heads = _low_bits(
                (heads ^ heads >> shift) * np.uint64(multiplier), self.head_bits
            )
        return heads ^ heads >> shift


class Entries(NamedTuple):
    """Distinct keys in ascending order, with their counts."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(
        cls, heads: np.ndarray, tails: np.ndarray, counts: np.ndarray
    ) -> "Entries":
        """Sum the counts of duplicate keys. The stable sort merges any presorted runs."""
        order = np.argsort(heads, kind="stable")
        starts = run_starts(heads[order], tails[order])
        if np.any(np.diff(heads[order[starts]]) == 0):
            order = np.lexsort((tails, heads))
            starts = run_starts(heads[order], tails[order])
        first_idx = order[starts]
        return cls(
            heads[first_idx], tails[first_idx], np.add.reduceat(counts[order], starts)
        )


@dataclass(frozen=True)
class QuotientFilter:
    """Rank-and-select quotient filter: the n-th ``occupied`` quotient maps to the n-th run end.

    A run starts at its quotient's slot, or immediately after the previous run. Each entry uses
    one slot for its remainder, which is the rest of the head plus the tail. An entry with a count
    above one is followed by slots holding the digits of ``count - 1``, flagged in ``is_digit``.
    """

    quotient_bits: int
    rest_bits: int
    tail_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    rests: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, entries: Entries, head_bits: int, tail_bits: int) -> "QuotientFilter":
        """Build the smallest filter that holds the entries within :data:`MAX_LOAD_FACTOR`."""
        extra_counts = (entries.counts - 1).astype(np.uint64)
        min_slots = int(
            (len(extra_counts) + np.count_nonzero(extra_counts)) / MAX_LOAD_FACTOR
        )
        quotient_bits = min(min_slots.bit_length(), head_bits)
        rest_bits = head_bits - quotient_bits
        quotients = (entries.heads >> np.uint64(rest_bits)).astype(np.int64)

        digit_bits = _digit_bits(rest_bits)
        shifts = np.arange(
            0, int(extra_counts.max(initial=0)).bit_length(), digit_bits, np.uint64
        )
        widths = sum(
            ((extra_counts >> shift) > 0 for shift in shifts),
            np.ones(len(extra_counts), np.int64),
        )
        offsets = offsets_of(widths)[:-1]
        slots = offsets + np.maximum.accumulate(quotients - offsets)
        ends = slots + widths

        size = int(ends.max(initial=1 << quotient_bits))
        occupied, run_ends, is_digit = np.zeros((3, size), bool)
        rests, tails = np.zeros((2, size), np.uint64)
        occupied[quotients] = True
        run_ends[ends[run_starts(quotients) - 1] - 1] = True
        rests[slots], tails[slots] = _low_bits(entries.heads, rest_bits), entries.tails
        for position, shift in enumerate(shifts, 1):
            has_digit = np.flatnonzero(widths > position)
            is_digit[slots[has_digit] + position] = True
            rests[slots[has_digit] + position] = _low_bits(
                extra_counts[has_digit] >> shift, digit_bits
            )
        return cls(
            quotient_bits,
            rest_bits,
            tail_bits,
            occupied,
            run_ends,
            is_digit,
            rests,
            tails,
        )

    @property
    def head_bits(self) -> int:
        return self.quotient_bits + self.rest_bits

    def entries(self) -> Entries:
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        is_digit = self.is_digit[used_slots]
        slots = used_slots[~is_digit]
        digit_slots = used_slots[is_digit]

        counts = np.ones(len(slots), np.int64)
        entry_idx = slots.searchsorted(digit_slots) - 1
        shifts = (digit_slots - slots[entry_idx] - 1) * _digit_bits(self.rest_bits)
        np.add.at(counts, entry_idx, self.rests[digit_slots].astype(np.int64) << shifts)
        quotients = np.repeat(quotients, ends - starts)[~is_digit].astype(np.uint64)
        heads = quotients << np.uint64(self.rest_bits) | self.rests[slots]
        return Entries(heads, self.tails[slots], counts)

    def to_bytes(self) -> bytes:
        """Serialize each slot as three flag bits plus its remainder in the fewest whole bytes."""
        header = _HEADER.pack(
            self.quotient_bits, self.rest_bits, self.tail_bits, len(self.rests)
        )
        flags = np.packbits([self.occupied, self.run_ends, self.is_digit])
        widths = _byte_widths(self.rest_bits, self.tail_bits)
        rests, tails = (
            values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
            for values, width in zip((self.rests, self.tails), widths)
        )
        return header + flags.tobytes() + rests + tails

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        quotient_bits, rest_bits, tail_bits, size = _HEADER.unpack_from(data)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        flags, slots = np.split(payload, [math.ceil(3 * size / 8)])
        rest_bytes, tail_bytes = _byte_widths(rest_bits, tail_bits)
        padded = np.zeros((2, size, 8), np.uint8)
        slots = slots.reshape(-1, size)
        padded[0, :, :rest_bytes] = slots[:rest_bytes].T
        padded[1, :, :tail_bytes] = slots[rest_bytes:].T
        flags = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        return cls(
            quotient_bits, rest_bits, tail_bits, *flags, *padded.view("<u8")[:, :, 0]
        )


def _byte_widths(rest_bits: int, tail_bits: int) -> tuple[int, int]:
    return max(1, math.ceil(rest_bits / 8)), math.ceil(tail_bits / 8)


def _digit_bits(rest_bits: int) -> int:
    return min(32, 8 * _byte_widths(rest_bits, 0)[0])


def merge_filters(filters: Iterable[QuotientFilter]) -> Entries:
    """Merge the entries of filters that share a key space, summing the counts of equal keys."""
    return Entries.summed(*map(np.concatenate, zip(*(qf.entries() for qf in filters))))


def cut(
    entries: Entries, head_bits: int, tail_bits: int, prefix_bits: int
) -> Iterator[tuple[int, QuotientFilter]]:
    """Partition entries by head prefix and yield ``(prefix, filter)``. Filters omit the prefix."""
    suffix_bits = head_bits - prefix_bits
    prefixes = entries.heads >> np.uint64(suffix_bits)
    stripped = entries._replace(heads=_low_bits(entries.heads, suffix_bits))
    starts = run_starts(prefixes).tolist()
    for start, end in zip(starts, [*starts[1:], None]):
        partition = Entries(*(column[start:end] for column in stripped))
        yield int(prefixes[start]), QuotientFilter.of(partition, suffix_bits, tail_bits)
