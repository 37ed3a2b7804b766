"""Word shingles of a text as 64-bit hashes, computed with NumPy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle is a run of consecutive words; a text with fewer words than that has
one shingle, its whole word sequence, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5

# Bytes hashed at a time; a block ends at the next white space.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[_LOWER]


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _block_words(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    # Letters of all words, end to end, and each letter's place in its word.
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    return mix(np.add.reduceat(_BYTE[letters] * _powers(lengths.max())[place], firsts))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in text order."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_block_words(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def shingle_hashes(text: str | None, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; null text has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for offset in range(size):
        total = total * _BASE + words[offset : offset + len(total)]
    return np.unique(mix(total))
