"""Word shingle sets, their min-max hash signatures, and Jaccard similarity within small groups."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trueup.llm.texts import Texts, mix64, counts_to_offsets, run_starts, window_hashes

# Set-by-shingle matrices are built in chunks of about this many cells.
_MAX_CHUNK_CELLS = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        percent: Minimum Jaccard similarity, as a percentage.
        band_rows: Hashes per band. Higher values give fewer false positives but need more bands.
        miss_rate: Probability that two sets exactly at the threshold share no band.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """Number of LSH bands. Always even, as half use minima and half use maxima."""
        band_miss_rate = max(1 - (self.percent / 100) ** self.band_rows, self.miss_rate)
        return 2 * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)

    def sets(self, batch: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case."""
        texts = Texts(batch)
        texts.lower_ascii()
        words = texts.words()
        hashes = texts.hashes(words)
        offsets = counts_to_offsets(texts.count_owners(words.owners))
        shingles, positions = window_hashes(hashes, words.owners, self.shingle_words)
        sets = np.split(shingles, np.searchsorted(positions, offsets[1:-1]))
        for i, doc_shingles in enumerate(sets):
            if not len(doc_shingles):
                span = slice(offsets[i], offsets[i + 1])
                doc_shingles, _ = window_hashes(
                    hashes[span], words.owners[span], max(len(hashes[span]), 1)
                )
            doc_shingles.sort()
            sets[i] = doc_shingles[run_starts(doc_shingles)]
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minimum and maximum under each permutation. Sets must be non-empty.

        The probability that two sets agree on a given value equals their Jaccard similarity (Ji
        et al., 2013), so a signature needs only half as many permutations as it has values.
        """
        num_permutations = self.bands * self.band_rows // 2
        multipliers = mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
        shingles = np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.uint32)
        starts = counts_to_offsets([*map(len, sets)])[:-1]
        permuted = np.empty_like(shingles)
        extrema = np.empty((2, num_permutations, len(sets)), np.uint32)
        for multiplier, minima, maxima in zip(multipliers, *extrema, strict=True):
            np.multiply(shingles, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extrema.reshape(2 * num_permutations, len(sets)).T

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one hash per set and band. A permutation's min and max go to different bands."""
        signatures = self.signatures(sets)
        salted = mix64(signatures + (np.arange(signatures.shape[1]) << 32))
        return (
            salted.reshape(len(sets), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Compare the sets indexed by ``probes`` with all ``sets`` and merge similar sets' labels.

        Yields each changed label paired with the smallest label in its connected component.
        """
        sizes = np.array([*map(len, sets)])
        overlaps = _intersection_sizes(sets, probes)
        is_similar = 100 * overlaps >= self.percent * (
            sizes[probes, None] + sizes - overlaps
        )
        unique_labels, label_ids = np.unique(labels, return_inverse=True)
        roots = np.arange(len(unique_labels))
        for neighbours in is_similar[
            (is_similar & (label_ids[probes, None] != label_ids)).any(axis=1)
        ]:
            neighbour_roots = roots[label_ids[neighbours]]
            roots[np.isin(roots, neighbour_roots)] = neighbour_roots.min()
        changed = np.flatnonzero(roots != np.arange(len(unique_labels)))
        return zip(unique_labels[changed], unique_labels[roots[changed]], strict=True)


def _intersection_sizes(sets: Sequence[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Count the shingles each probe shares with each set by multiplying binary matrices."""
    sizes = np.array([*map(len, sets)])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    width = _MAX_CHUNK_CELLS // len(sets) + 1
    for start in range(0, len(doc_freqs), width):
        entries = slice(*np.searchsorted(columns, (start, start + width)))
        chunk = np.zeros((len(sets), min(width, len(doc_freqs) - start)), np.float32)
        chunk[rows[entries], columns[entries] - start] = 1
        overlaps += (chunk[probes] @ chunk.T).astype(np.int64)
    overlaps[np.arange(len(probes)), probes] = sizes[probes]
    return overlaps
