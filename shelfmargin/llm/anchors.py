"""Co-locate identical windows of a corpus without shuffling every window.

A window's *anchor* (minimizer) is its n-gram with the smallest hash, so identical windows have the same anchor.
Adjacent windows usually share an anchor, and such a run is a *segment*. Only segments with a repeated anchor can
contain duplicates, and bucketing them by anchor puts all copies of a window in the same bucket. See Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004.
"""

from dataclasses import dataclass

import numpy as np

from shelfmargin.llm.ragged import concat_ranges, mix64

MAX_WINDOW = 500
HOT_ANCHOR_THRESHOLD = 20_000
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


@dataclass(frozen=True)
class Segments:
    """Runs of ``counts`` windows from ``starts``, with each anchor's hash (``keys``) and relative offset (``leads``)."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    leads: np.ndarray


@dataclass(frozen=True)
class Anchors:
    """Anchor selection for sliding windows of ``window`` elements (bytes or words)."""

    window: int
    gram: int
    hot: int = HOT_ANCHOR_THRESHOLD

    def __post_init__(self):
        if not 1 <= self.gram <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"A window must be 1 to {MAX_WINDOW} long, not {self.window}"
            )

    @property
    def density(self) -> float:
        """The expected number of segments per element."""
        return 2 / (self.window - self.gram + 2)

    def segments(self, hashes: np.ndarray, offsets: np.ndarray) -> Segments:
        """Group each text's windows into segments, given the n-gram hash at each position."""
        anchors = self._anchor_positions(hashes)
        long_enough = np.diff(offsets) >= self.window
        text_starts = offsets[:-1][long_enough]
        text_stops = offsets[1:][long_enough] - self.window + 1
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[text_starts] = is_boundary[text_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        text_starts = np.searchsorted(boundaries, text_starts)
        text_stops = np.searchsorted(boundaries, text_stops)
        idx = concat_ranges(text_starts, text_stops - text_starts)
        starts = boundaries[idx]
        return Segments(
            starts,
            boundaries[idx + 1] - starts,
            mix64(hashes[anchors[starts]]),
            anchors[starts] - starts,
        )

    def suspects(
        self, hashes: np.ndarray, segments: Segments, anchor_counts: np.ndarray
    ) -> Segments:
        """Return duplicate candidates: segments whose anchor occurs more than once in the corpus.

        A hot anchor, such as one in a line shared by a third of all documents, would skew its bucket. To avoid this,
        each of its windows becomes a separate segment, keyed by a hash of the full window.
        """
        is_hot = anchor_counts > self.hot
        is_regular = (anchor_counts > 1) & ~is_hot
        hot_starts = concat_ranges(segments.starts[is_hot], segments.counts[is_hot])
        keys = mix64(hashes[hot_starts + self.window - self.gram])
        for shift in range(0, self.window - self.gram, self.gram):
            keys = mix64(keys + hashes[hot_starts + shift])
        return Segments(
            np.concatenate((segments.starts[is_regular], hot_starts)),
            np.concatenate((segments.counts[is_regular], np.ones_like(hot_starts))),
            np.concatenate((segments.keys[is_regular], keys)),
            np.concatenate((segments.leads[is_regular], np.zeros_like(hot_starts))),
        )

    def _anchor_positions(self, hashes: np.ndarray) -> np.ndarray:
        """Compute a sliding argmin by doubling. Positions are packed into the low hash bits to break ties leftmost."""
        span = self.window - self.gram + 1
        anchors = np.empty(max(len(hashes) - span + 1, 0), np.int32)
        positions = np.arange(_CHUNK_SIZE + span, dtype=np.uint64)
        for start in range(0, len(anchors), _CHUNK_SIZE):
            minima = hashes[start : start + _CHUNK_SIZE + span - 1] & ~_POSITION_MASK
            minima |= positions[: len(minima)]
            width = 1
            while shift := min(width, span - width):
                minima = np.minimum(minima[:-shift], minima[shift:])
                width += shift
            anchors[start : start + _CHUNK_SIZE] = (
                minima & _POSITION_MASK
            ) + np.uint64(start)
        return anchors
