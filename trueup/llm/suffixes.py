"""Sample suffixes for indexing using minimizers, and extend matches within small groups.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its
minimizer, which depends only on the window's own bytes. Identical windows therefore select the
same anchor, so only suffixes that start at anchors need to be indexed. Windows that share an
anchor are consecutive and together form a *segment* (``piece``) of the text. Within a segment, a
window is identified by its *lead*: the offset of the anchor from the start of the window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from trueup.llm.texts import sliding_uint64_view

# Windows are processed in chunks so that a position fits into the low bits of its rank.
_POSITION_BITS = 20
_WINDOWS_PER_CHUNK = 2**18
_RANK_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW_PRIORITY_BIT = np.uint64(2**63)


@dataclass(frozen=True)
class Windows:
    """Anchor selection and matching for sliding windows of ``size`` bytes."""

    size: int

    def __post_init__(self):
        if not 1 <= self.size <= _WINDOWS_PER_CHUNK:
            raise ValueError(f"a repeat must have 1 to {_WINDOWS_PER_CHUNK} bytes")

    @property
    def head(self) -> int:
        """Length of the prefix that suffixes are sorted by.

        Every window has at least this many bytes starting at its anchor.
        """
        return min(self.size, max(self.size // 5, 8), 64)

    @property
    def leads(self) -> int:
        return self.size - self.head + 1

    def pieces(self, text: bytes) -> Iterator[tuple[int, int | None, int]]:
        """Yield ``(start, anchor, end)`` at least once for each distinct segment of ``text``.

        Segments found to repeat within the text are merged and yielded with an anchor of ``None``.
        """
        for offset in range(0, len(text) - self.size + 1, _WINDOWS_PER_CHUNK):
            chunk = text[offset : offset + _WINDOWS_PER_CHUNK + self.size - 1]
            starts, anchors = self._anchors(chunk)
            ends = [*(starts[1:] + self.size - 1).tolist(), len(chunk)]
            first_starts, repeated = {}, []
            for start, anchor, end in zip(
                starts.tolist(), anchors.tolist(), ends, strict=True
            ):
                first_start = first_starts.setdefault(chunk[start:end], start)
                if first_start == start:
                    yield offset + start, offset + anchor, offset + end
                else:
                    repeated += [(first_start, first_start + end - start), (start, end)]
            for start, end in merge_intervals(repeated):
                yield offset + start, None, offset + end

    def shared_leads(
        self, segments: Sequence[bytes], anchors: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum and minimum lead of the windows each segment shares with any other.

        Segments are sorted twice: by the bytes after the anchor, and by the reversed bytes before
        it. Two segments share a window if, in both orders, all common prefixes between them are
        long enough to cover it. The maximum lead is -1 for a segment with no shared window.
        """
        count = len(segments)
        leads = np.arange(self.leads)[:, None]
        pairs = list(zip(segments, anchors, strict=True))
        left_ids = _prefix_group_ids(
            [segment[:anchor][::-1] for segment, anchor in pairs], leads
        )
        right_ids = _prefix_group_ids(
            [segment[anchor:] for segment, anchor in pairs], self.size - leads
        )
        keys = (left_ids.astype(np.int64) * count + right_ids) * count + np.arange(
            count
        )
        keys.sort(axis=1)
        window_ids = keys // count
        lead, idx = np.nonzero(window_ids[:, 1:] == window_ids[:, :-1])
        shared = np.zeros((count, self.leads), bool)
        shared[keys[lead, idx] % count, lead] = shared[
            keys[lead, idx + 1] % count, lead
        ] = True
        max_leads = self.leads - 1 - shared[:, ::-1].argmax(axis=1)
        return np.where(shared.any(axis=1), max_leads, -1), shared.argmax(axis=1)

    def _anchors(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's start and anchor, the position of the lowest-hashing 8-byte gram.

        Positions whose gram recurs within their prefix get the lowest priority; otherwise every
        period of a repeated word would be an anchor. The full recurrence mask is computed only if
        such a position would be selected.
        """
        grams = sliding_uint64_view(chunk + bytes(7)) & np.uint64(
            2 ** (8 * min(self.head, 8)) - 1
        )
        num_positions = len(chunk) - self.head + 1
        shifts = np.arange(1, self.head - 7)
        ranks = (
            grams[:num_positions] * _RANK_FACTOR
            >> (_POSITION_BITS + 1)
            << _POSITION_BITS
        )
        ranks |= np.arange(num_positions, dtype=np.uint64)
        starts, anchors = self._lowest(ranks)
        if (grams[anchors[:, None] + shifts] == grams[anchors, None]).any():
            is_recurring = np.zeros(num_positions, bool)
            for shift in shifts:
                is_recurring |= (
                    grams[:num_positions] == grams[shift : shift + num_positions]
                )
            ranks[is_recurring] |= _LOW_PRIORITY_BIT
            return self._lowest(ranks)
        return starts, anchors

    def _lowest(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width, num_leads = 1, self.leads
        while width < num_leads:
            step = min(width, num_leads - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        starts = np.concatenate(([0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1))
        return starts, (ranks[starts] & (2**_POSITION_BITS - 1)).astype(np.int64)


def merge_intervals(spans: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, end)`` spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _prefix_group_ids(strings: Sequence[bytes], lengths: np.ndarray) -> np.ndarray:
    """For each length, assign the same group id to strings that share a prefix of that length."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    strings, width = [strings[i] for i in order], max(map(len, strings)) + 1
    sizes = np.array([*map(len, strings)])
    byte_matrix = (
        np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(sizes[1:], sizes[:-1])] = True
    group_ids = np.zeros((len(lengths), len(strings)), np.int32)
    np.cumsum(
        mismatches.argmax(axis=1) < lengths,
        axis=1,
        dtype=np.int32,
        out=group_ids[:, 1:],
    )
    return group_ids.take(np.argsort(order), axis=1)
