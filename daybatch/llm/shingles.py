"""Word shingles of a text as 64-bit hashes, computed on whole byte arrays.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.  The hash of
a shingle is a polynomial over its bytes modulo 2**64, taken from prefix sums over the
whole text, so no shingle string is built.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Words hashed at a time: bounds the working memory for texts of any length.
BLOCK_WORDS = 100_000

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20250930).integers(1, 2**63, 256, dtype=np.uint64)
_EMPTY = np.empty(0, np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)

    @classmethod
    def upto(cls, size: int) -> None:
        if size > len(cls.up):
            size = 1 << size.bit_length()
            cls.up = _powers(_BASE, size)
            cls.down = _powers(pow(_BASE, -1, 1 << 64), size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _spans(words: list[bytes], width: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words), np.uint8)
    _Powers.upto(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_CODES[joined] * _Powers.up[: len(joined)], out=sums[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    first, last = starts[: len(words) - width + 1], ends[width - 1 :]
    return mix((sums[last] - sums[first]) * _Powers.down[first])


def shingle_set(text: bytes | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of ``text``.  A text of fewer
    words has its whole word sequence as its only shingle; one without words has none."""
    words = text.lower().split() if text else []
    if not words:
        return _EMPTY
    width = min(width, len(words))
    parts = [
        _spans(words[i : i + BLOCK_WORDS + width - 1], width)
        for i in range(0, len(words) - width + 1, BLOCK_WORDS)
    ]
    found = np.sort(np.concatenate(parts) if len(parts) > 1 else parts[0])
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole shingle set."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64) if len(shingles) else np.uint64(0)
    return int(np.int64(total))
