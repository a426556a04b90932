"""A wavelet matrix: a sequence of integers as bit planes with rank and select.

Plane 0 holds every value's highest bit. Each next plane holds the next bit after a stable
partition by the one before, zeros first. Counting ones up to a position is then enough to
read a value, to count a value in a range and to find its k-th occurrence. Planes are stored
in blocks, compressed one by one where that helps; the ones before each block are stored with
them, so a look-up opens one block for each plane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_BITS = 1 << 16
_BLOCK = BLOCK_BITS // 8


class WaveletMatrix:
    """Reads a serialized matrix; blocks are decompressed when first used."""

    def __init__(self, raw: bytes | memoryview):
        self.raw = memoryview(raw)
        self.length, self.bits, self.blocks = struct.unpack_from("<QII", self.raw)
        count = self.bits * self.blocks
        self.zeros = np.frombuffer(self.raw, "<u8", self.bits, 16)
        self.before = np.frombuffer(self.raw, "<u8", count, 16 + 8 * self.bits).reshape(self.bits, self.blocks)
        self.ends = np.frombuffer(self.raw, "<u8", count + 1, 16 + 8 * (self.bits + count))
        self.body = 16 + 8 * (self.bits + 2 * count + 1)
        self._open: dict[int, np.ndarray] = {}

    @staticmethod
    def pack(values: np.ndarray, bits: int) -> bytes:
        """Serialize values below ``2**bits``."""
        n, blocks = len(values), -(-len(values) // BLOCK_BITS)
        zeros, before, parts = np.zeros(bits, "<u8"), np.zeros((bits, blocks), "<u8"), []
        rest = values
        for plane in range(bits):
            ones = (rest >> (bits - 1 - plane)) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            zeros[plane] = n - int(ones.sum())
            for k in range(blocks):
                block = packed[k * _BLOCK:(k + 1) * _BLOCK]
                if k + 1 < blocks:
                    before[plane, k + 1] = before[plane, k] + int(np.bitwise_count(block).sum(dtype=np.int64))
                plain = block.tobytes()
                small = zlib.compress(plain, 1)
                parts.append(small if len(small) < len(plain) else plain)
            rest = np.concatenate([rest[~ones], rest[ones]])
        ends = np.cumsum([0, *map(len, parts)]).astype("<u8")
        return b"".join([struct.pack("<QII", n, bits, blocks), zeros.tobytes(), before.tobytes(), ends.tobytes(), *parts])

    def _block(self, plane: int, k: int) -> np.ndarray:
        at = plane * self.blocks + k
        if at not in self._open:
            part = self.raw[self.body + int(self.ends[at]):self.body + int(self.ends[at + 1])]
            size = -(-min(BLOCK_BITS, self.length - k * BLOCK_BITS) // 8)
            self._open[at] = np.frombuffer(part if len(part) == size else zlib.decompress(part), np.uint8)
        return self._open[at]

    def _ones(self, plane: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        k, inside = divmod(end, BLOCK_BITS)
        if k == self.blocks:
            return self.length - int(self.zeros[plane])
        block, whole = self._block(plane, k), inside // 8
        partial = int(block[whole]) & ((1 << inside % 8) - 1) if inside % 8 else 0
        return int(self.before[plane, k]) + int(np.bitwise_count(block[:whole]).sum(dtype=np.int64)) + partial.bit_count()

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for plane in range(self.bits):
            ones = self._ones(plane, at)
            bit = self._ones(plane, at + 1) - ones
            at = int(self.zeros[plane]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for plane in range(self.bits):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if value >> (self.bits - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` in [start, end)."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def find(self, value: int, nth: int) -> int:
        """Position of the occurrence number ``nth`` (from 0) of ``value``; IndexError past the last."""
        first, last = self._range(value, 0, self.length)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        at = first + nth
        for plane in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - plane) & 1
            rank = at - int(self.zeros[plane]) if one else at
            low, high = 0, self.length - 1  # the position whose bit is the rank-th of its kind
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(plane, middle + 1)
                if (ones if one else middle + 1 - ones) > rank:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        rest = np.zeros(self.length, np.uint32)
        for plane in reversed(range(self.bits)):
            packed = np.concatenate([self._block(plane, k) for k in range(self.blocks)]) if self.blocks else np.empty(0, np.uint8)
            ones = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            merged, zeros = np.empty_like(rest), int(self.zeros[plane])
            merged[~ones] = rest[:zeros]
            merged[ones] = rest[zeros:] | np.uint32(1 << (self.bits - 1 - plane))
            rest = merged
        return rest
