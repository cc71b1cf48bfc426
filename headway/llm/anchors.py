"""Content-defined anchors: equal stretches of text pick the same places to be compared at."""

from __future__ import annotations

import numpy as np

SLICE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_LOW = np.uint64((1 << 20) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Anchors:
    """Finds, for every window of ``window`` bytes, the ``gram`` bytes in it with the least hash.

    The choice depends only on the window's bytes (the leftmost of equal grams wins), so equal
    windows have equal anchors at the same distance from their start.
    """

    def __init__(self, window: int, gram: int):
        self.window, self.gram, self.width = window, gram, window - gram + 1
        self.values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = _powers(_BASE, SLICE + window + 1)
        self.down = _powers(pow(_BASE, -1, 1 << 64), SLICE + window + 1)

    def _slice(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor of each window start of one slice, and the hash of the gram at every place."""
        n = len(text)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[text] * self.up[:n], out=total[1:])
        hashes = (total[self.gram:] - total[:-self.gram]) * self.down[:n - self.gram + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        keyed = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        w, m = self.width, len(keyed)
        rows = np.full(-(-m // w) * w, np.uint64(2 ** 64 - 1))
        rows[:m] = keyed
        rows = rows.reshape(-1, w)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = m - w + 1
        return (np.minimum(behind[:starts], ahead[w - 1:w - 1 + starts]) & _LOW).astype(np.int64), hashes

    def runs(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with one anchor, over documents laid end to end in ``text``.

        ``ends`` are the documents' ends. Returns each run's first and last window start, the
        place of its anchor and the anchor's hash. Windows never cross documents.
        """
        first, last, place, key = [], [], [], []
        for at in range(0, len(text) - self.window + 1, SLICE):
            part = text[at:at + SLICE + self.window - 1]
            anchor, hashes = self._slice(part)
            cut = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            inside = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(anchor) + self.window)] - at
            inner = np.concatenate((inside - self.window + 1, inside))
            cut = np.unique(np.concatenate(([0], cut, inner[(inner > 0) & (inner < len(anchor))])))
            stop = np.r_[cut[1:], len(anchor)] - 1
            whole = np.searchsorted(inside, cut, "right") == np.searchsorted(inside, cut + self.window - 1, "right")
            whole |= np.isin(cut + self.window, inside)
            cut, stop = cut[whole], stop[whole]
            first.append(cut + at)
            last.append(stop + at)
            place.append(anchor[cut] + at)
            key.append(hashes[anchor[cut]])
        if not first:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        first, last, place, key = map(np.concatenate, (first, last, place, key))
        fresh = np.r_[True, (place[1:] != place[:-1]) | (first[1:] != last[:-1] + 1)][:len(first)]
        heads = np.flatnonzero(fresh)
        return first[heads], last[np.r_[heads[1:], len(first)] - 1], place[heads], key[heads]
