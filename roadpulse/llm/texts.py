"""Vectorized tokenization and hashing of texts stored in a contiguous byte buffer."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 48


@dataclass(frozen=True)
class ByteRanges:
    """Byte ranges grouped by text. Text `i` has the ranges at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each range."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str | bytes | None]) -> "Texts":
        """Build from strings or bytes, treating nulls as empty."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        return (self[row] for row in range(len(self)))

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> ByteRanges:
        """Return the contiguous runs of bytes selected by `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> ByteRanges:
        """Return the byte ranges of words, split on ASCII whitespace."""
        return self.runs(~is_space(self.data))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def read_64bit_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read a 64-bit integer at every byte offset, zero-padding the end of the buffer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range. Ranges must be non-empty."""
    blocks = read_64bit_words(data)
    lengths = ends - starts
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    active_indices = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[active_indices] - offset
        block = (
            blocks[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active_indices] = mix64(hashes[active_indices] ^ block)
        active_indices = active_indices[remaining > 8]
    for index in np.flatnonzero(lengths > _LONG_SPAN):
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows] + np.uint64(width)
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)
