"""Words and word shingles of a text as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: One odd factor per place in a shingle.
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, SHINGLE_WORDS + 1)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their sums and ranges behave as random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct five-word shingles, sorted.  A shorter text is one shingle,
    one without words has none."""
    w = word_hashes(text)
    if len(w) == 0:
        return w
    if len(w) < SHINGLE_WORDS:
        return mix((w * _FACTORS[: len(w)]).sum(keepdims=True) + np.uint64(len(w)))
    n = len(w) - SHINGLE_WORDS + 1
    h = w[:n] * _FACTORS[0]
    for i in range(1, SHINGLE_WORDS):
        h += w[i : i + n] * _FACTORS[i]
    return np.unique(mix(h))


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def batch_word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and how many each text has.

    Words are found and hashed eight bytes at a time for the whole batch, which
    is several times faster than going through them one by one.  The hashes are
    others than those of ``word_hashes``.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() if t else b"" for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n" + bytes(8), np.uint8)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(blank[1:-8] != blank[:-9]) + 1
    at, left = edges[::2], edges[1::2] - edges[::2]
    begin = np.cumsum([1] + [len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(at, begin))
    hashes = mix(left.astype(np.uint64) * _ODD)
    every_eight, open_words = np.lib.stride_tricks.sliding_window_view(data, 8), np.arange(len(at))
    while len(open_words):
        part = np.ascontiguousarray(every_eight[at]).view("<u8").ravel() & _FIRST_BYTES[np.minimum(left, 8)]
        hashes[open_words] = mix(hashes[open_words] * _ODD ^ part)
        more = left > 8
        open_words, at, left = open_words[more], at[more] + 8, left[more] - 8
    return hashes, counts
