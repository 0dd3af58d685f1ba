"""Store a sequence of token ids as a wavelet matrix in a single compressed file.

Ids are mapped to codes in order of descending frequency. Plane 0 holds the most significant bit
of each code. The codes are then stably partitioned by that bit, zeros first, and the next plane
holds their next bit. Mapping a position down takes one ``rank`` per plane, and mapping it back
up takes one ``select`` per plane.

Each plane is stored as independently compressed blocks, with their popcounts in a directory, so
a lookup reads only the blocks it needs. The file layout is little-endian:

    magic, token count u64, distinct id count u64, note size in bytes u64
    the ids u32, most frequent first
    for each plane and block: compressed size u32, popcount u32
    the note (caller-defined metadata)
    the blocks, plane by plane
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from crawlprep.llm.arrays import offsets_of, run_starts

BLOCK_BITS = 2**17

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQQ")
_U32 = np.dtype("<u4")


def _compute_shape(n_tokens: int, n_distinct: int) -> tuple[int, int]:
    """Return the number of planes and of blocks per plane, covering the past-the-end position."""
    return max(n_distinct - 1, 1).bit_length(), n_tokens // BLOCK_BITS + 1


def write_matrix(file: pa.NativeFile, ids: np.ndarray, note: bytes = b"") -> None:
    """Write the wavelet matrix of ``ids``."""
    chunks = np.split(ids, range(BLOCK_BITS, len(ids) + 1, BLOCK_BITS))
    vocab_size = int(ids.max(initial=0)) + 1
    counts = sum(np.bincount(chunk, minlength=vocab_size) for chunk in chunks)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    chunks = [id_to_code.take(chunk) for chunk in chunks]

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks = []
    directory = []
    for shift in reversed(range(_compute_shape(len(ids), len(alphabet))[0])):
        zeros, ones = [], []
        for chunk in chunks:
            bits = (chunk & 1 << shift) != 0
            zeros.append(chunk.compress(~bits))
            ones.append(chunk.compress(bits))
            blocks.append(
                compressor.compress(np.packbits(bits, bitorder="little").tobytes())
            )
            directory.append((len(blocks[-1]), len(ones[-1])))
        chunks = np.split(
            np.concatenate(zeros + ones), range(BLOCK_BITS, len(ids) + 1, BLOCK_BITS)
        )

    file.write(_HEADER.pack(_MAGIC, len(ids), len(alphabet), len(note)))
    file.write(
        alphabet.astype(_U32).tobytes() + np.array(directory, _U32).tobytes() + note
    )
    file.writelines(blocks)


class BitPlane:
    """A bit vector of ``length`` bits, stored in compressed blocks delimited by byte ``offsets``."""

    def __init__(
        self,
        file: pa.NativeFile,
        length: int,
        offsets: np.ndarray,
        popcounts: np.ndarray,
    ):
        self._file = file
        self._length = length
        self._offsets = offsets.tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        ones_before = offsets_of(popcounts)
        bits_before = np.minimum(np.arange(len(ones_before)) * BLOCK_BITS, length)
        # Cumulative counts of zeros and of ones before each block.
        self.before = bits_before - ones_before, ones_before
        self.zeros = int(self.before[0][-1])

    def _words(self, block: int) -> np.ndarray:
        start, end = self._offsets[block : block + 2]
        packed = self._decompressor.decompress(self._file.read_at(end - start, start))
        return np.frombuffer(packed.ljust(BLOCK_BITS // 8, b"\0"), "<u8")

    def bits(self, block: int) -> np.ndarray:
        size = min(BLOCK_BITS, self._length - block * BLOCK_BITS)
        return np.unpackbits(self._words(block).view(np.uint8), bitorder="little")[
            :size
        ].view(bool)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ones before each position, and the bit at that position."""
        ranks = np.empty(len(positions), np.int64)
        bits = np.empty(len(positions), bool)
        for block, indices in _group_by_block(positions // BLOCK_BITS):
            words, (word_index, bit_offset) = self._words(block), np.divmod(
                positions[indices] % BLOCK_BITS, 64
            )
            shifted = words[word_index] >> bit_offset.astype(np.uint64)
            cumulative_ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)[
                word_index
            ]
            ranks[indices] = (
                self.before[1][block] + cumulative_ones - np.bitwise_count(shifted)
            )
            bits[indices] = shifted & 1
        return ranks, bits

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self.before[bit]
        positions = np.empty(len(ranks), np.int64)
        for block, indices in _group_by_block(
            block_ranks.searchsorted(ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(self.bits(block) == bit)
            positions[indices] = (
                block * BLOCK_BITS + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks, kind="stable")
    starts = run_starts(blocks[order])
    return zip(blocks[order[starts]].tolist(), np.split(order, starts[1:]))


class WaveletMatrix:
    """Reader for files written by :func:`write_matrix`. Blocks are read lazily."""

    def __init__(self, file: pa.NativeFile):
        magic, self.length, n_distinct, note_size = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a wavelet matrix of token ids")
        n_planes, n_blocks = _compute_shape(self.length, n_distinct)
        self._alphabet = np.frombuffer(file.read(4 * n_distinct), _U32)
        sizes, popcounts = (
            np.frombuffer(file.read(8 * n_planes * n_blocks), _U32).reshape(-1, 2).T
        )
        self.note = file.read(note_size)
        offsets = file.tell() + offsets_of(sizes)
        self._planes = [
            BitPlane(
                file,
                self.length,
                offsets[i : i + n_blocks + 1],
                popcounts[i : i + n_blocks],
            )
            for i in range(0, len(sizes), n_blocks)
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, bits = plane.rank(positions)
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
            codes = 2 * codes + bits
        return self._alphabet[codes]

    def _descend(self, token_id: int) -> tuple[list[int], range]:
        """Return the bits of an id's code and the range it occupies after the last partition."""
        codes = np.flatnonzero(self._alphabet == token_id)
        if not len(codes):
            return [], range(0)
        bits = [int(digit) for digit in f"{codes[0]:0{len(self._planes)}b}"]
        bounds = np.array([0, self.length])
        for plane, bit in zip(self._planes, bits):
            ranks, _ = plane.rank(bounds)
            bounds = plane.zeros + ranks if bit else bounds - ranks
        return bits, range(*bounds)

    def count(self, token_id: int) -> int:
        """Count the occurrences of an id, reading at most two blocks per plane."""
        return len(self._descend(token_id)[1])

    def counts(
        self, token_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``token_ids`` present (default: all) and their counts. No block is read twice."""
        codes = np.arange(len(self._alphabet))
        if token_ids is not None:
            codes = codes[np.isin(self._alphabet, token_ids)]
        bounds = np.tile([0, self.length], len(codes))
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            ranks, _ = plane.rank(bounds)
            bounds = np.where(
                np.repeat(codes >> shift & 1, 2), plane.zeros + ranks, bounds - ranks
            )
        return self._alphabet[codes], bounds[1::2] - bounds[::2]

    def locate(self, token_id: int) -> np.ndarray:
        """Return all positions of an id in ascending order."""
        bits, match_range = self._descend(token_id)
        positions = np.arange(match_range.start, match_range.stop)
        for plane, bit in zip(reversed(self._planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the partitions from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        next_codes = np.empty_like(codes)
        ids = np.empty(self.length, _U32)
        spans = [
            slice(start, start + BLOCK_BITS)
            for start in range(0, self.length + 1, BLOCK_BITS)
        ]
        for shift, plane in enumerate(reversed(self._planes)):
            codes[plane.zeros :] |= 1 << shift
            zeros = np.split(codes[: plane.zeros], plane.before[0][1:-1])
            ones = np.split(codes[plane.zeros :], plane.before[1][1:-1])
            for block, span in enumerate(spans):
                bits = plane.bits(block)
                next_codes[span][np.flatnonzero(~bits)] = zeros[block]
                next_codes[span][np.flatnonzero(bits)] = ones[block]
            next_codes, codes = codes, next_codes
        for span in spans:
            ids[span] = self._alphabet.take(codes[span])
        return ids
