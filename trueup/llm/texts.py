"""Vectorized tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand list lengths into each element's list index and its position within that list."""
    list_ids = np.repeat(np.arange(len(counts)), counts)
    return list_ids, np.arange(len(list_ids)) - counts_to_offsets(counts)[list_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a zero-copy view of ``data`` with one little-endian uint64 per byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def window_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` items within a text."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(
        text_ids[:num_windows] == text_ids[width - 1 : width - 1 + num_windows]
    )
    return mix64(windows[starts]), starts


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch, in ascending order. ``owners`` holds each range's text index."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class Texts:
    """A batch of non-null UTF-8 texts stored in one byte array, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self._padded = np.zeros(self.offsets[-1] + 8, np.uint8)
        self.data = self._padded[:-8]
        self.data[:] = np.frombuffer(terminated.buffers()[2], np.uint8, len(self.data))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> None:
        self.data[self.data - np.uint8(ord("A")) < 26] += ord("a") - ord("A")

    def is_blank(self) -> np.ndarray:
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self._runs(~self.is_blank())

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        return self._runs(self.data != ord("\n"))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_owners(self, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(self))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        chunks = sliding_uint64_view(self._padded)
        lengths = spans.ends - spans.starts
        sums = mix64(chunks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_counts(counts)
        offsets = spans.starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
        tail = (
            chunks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(spans.ends[long_spans][span_idx] - offsets, 8)]
        )
        sums[long_spans] += np.add.reduceat(
            mix64(tail ^ mix64(chunk_idx + 1)), counts_to_offsets(counts)[:-1]
        )
        return mix64(sums + lengths.astype(np.uint64))

    def _runs(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, np.repeat(np.arange(len(self)), counts))
