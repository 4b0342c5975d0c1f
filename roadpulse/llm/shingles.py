"""Shingle sets as sorted hash arrays, bitmap signatures, and per-tile Jaccard similarity checks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from roadpulse.llm.batches import iter_slices
from roadpulse.llm.texts import Texts, hash_ranges, hash_windows
from roadpulse.llm.tiles import get_comparison_pairs

SURVIVOR_COLUMNS = ("tile", "side", "label", "node", "doc_id", "text_hash")
EDGE_COLUMNS = ("one", "other", "one_id", "other_id", "shared", "either")

# When the full sets are available, widen signatures by this factor to get a tighter bound.
_REFINEMENT = 8
_WORDS_PER_BATCH = 1 << 17


def shingle_hashes(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Yield each text's `width`-word shingle hashes, or one hash of all words if it has fewer."""
    lowered = texts.lowered()
    words = lowered.words()
    hashes = hash_ranges(lowered.data, words.starts, words.ends)
    windows = hash_windows(hashes, width)
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if end - start >= width:
            yield windows[start : end - width + 1]
        else:
            yield hash_windows(hashes[start:end], max(end - start, 1))


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def size_band(size: int) -> int:
    """Return the band `b` such that `2 ** (b - 1) <= size < 2 ** b`."""
    return size.bit_length()


def bitmap_signature(shingles: np.ndarray, width_factor: int = 1) -> np.ndarray:
    """Build an XOR bitmap signature whose width is a power of two set by the size band.

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two
    signatures is at most the size of the sets' symmetric difference.
    """
    num_bits = max(64, width_factor << size_band(len(shingles)))
    counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts & 1).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of unique values."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def intersection_upper_bounds(
    bitmaps: Sequence[np.ndarray],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the intersection size of each pair of `left` and `right` sets."""
    num_words = min(map(len, bitmaps))
    signatures = np.array(
        [_fold_signature(signature, num_words) for signature in bitmaps]
    )
    right_signatures = signatures[right]
    hamming_distances = np.empty((len(left), len(right)), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // max(right_signatures.size, 1))
    for start in range(0, len(left), batch_size):
        differing_bits = (
            signatures[left[start : start + batch_size], None] ^ right_signatures
        )
        hamming_distances[start : start + batch_size] = np.bitwise_count(
            differing_bits
        ).sum(axis=2)
    left_sizes = sizes[left, None]
    right_sizes = sizes[right]
    bitmap_bounds = (left_sizes + right_sizes - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(left_sizes, right_sizes))


def _fold_signature(signature: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a signature to `num_words` words, equivalent to building it at that width."""
    if len(signature) == num_words:
        return signature
    return np.bitwise_xor.reduce(signature.reshape(-1, num_words))


@dataclass(frozen=True)
class Similarity:
    """Match texts whose `width`-word shingle sets meet a Jaccard similarity `threshold`."""

    width: int
    threshold: Fraction

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also the other set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def reached(self, overlap, left_size, right_size):
        union_size = left_size + right_size - overlap
        return (
            self.threshold.denominator * overlap
            >= self.threshold.numerator * union_size
        )

    def screen(self, tile: pa.RecordBatch) -> tuple[np.ndarray, ...] | None:
        """Return the rows that have a candidate match in the tile, based on size and signature."""
        bitmaps = [np.frombuffer(raw, np.uint64) for raw in tile["bitmap"].to_pylist()]
        left, right, candidate_mask = self._possible_pairs(
            tile, bitmaps, tile["size"].to_numpy()
        )
        if not candidate_mask.any():
            return None
        rows = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return tuple(tile[name].to_numpy()[rows] for name in SURVIVOR_COLUMNS)

    def verify(
        self, tile: pa.RecordBatch, spanning: bool
    ) -> tuple[np.ndarray, ...] | None:
        """Return a tile's verified edges as node pairs, doc ids, and intersection and union sizes.

        If `spanning` is true, skip pairs that are already connected through other edges.
        """
        sets = [
            sorted_unique(hashes)
            for chunk in iter_slices(tile["text"])
            for hashes in shingle_hashes(Texts.of(tile["text"][chunk]), self.width)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = [bitmap_signature(shingles, _REFINEMENT) for shingles in sets]
        left, right, candidate_mask = self._possible_pairs(tile, bitmaps, sizes)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for src, is_candidate in zip(left.tolist(), candidate_mask, strict=True):
            for dst in right[is_candidate & (labels[right] != labels[src])].tolist():
                if labels[dst] == labels[src]:
                    continue
                overlap = intersection_size(sets[src], sets[dst])
                if self.reached(overlap, sizes[src], sizes[dst]):
                    edges.append((src, dst, overlap, sizes[src] + sizes[dst] - overlap))
                    if spanning:
                        labels[labels == labels[dst]] = labels[src]
        if not edges:
            return None
        src_rows, dst_rows, overlap, union_size = np.array(edges).T
        nodes = tile["node"].to_numpy()
        ids = tile["doc_id"].to_numpy()
        return (
            nodes[src_rows],
            nodes[dst_rows],
            ids[src_rows],
            ids[dst_rows],
            overlap,
            union_size,
        )

    def _possible_pairs(
        self, tile: pa.RecordBatch, bitmaps: Sequence[np.ndarray], sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = get_comparison_pairs(tile)
        labels = tile["label"].to_numpy()
        bounds = intersection_upper_bounds(bitmaps, sizes, left, right)
        pair_mask &= (labels[left, None] != labels[right]) & (bounds > 0)
        return (
            left,
            right,
            pair_mask & self.reached(bounds, sizes[left, None], sizes[right]),
        )
