"""Sets of hashed word shingles, computed over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text hashed at once.
STRETCH = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


PLACES = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in UTF-8 ``data``, and the number of words in each text.

    ``bounds`` delimits the texts.  Words are what white space of ASCII
    leaves, with A-Z in lower case.
    """
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    sizes = ends - begins
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    at = np.flatnonzero(solid)
    first = np.cumsum(sizes) - sizes
    within = np.arange(len(at)) - np.repeat(first, sizes)
    letters = data[at].astype(np.uint64)
    letters += np.uint64(32) * ((letters >= 65) & (letters <= 90)) + np.uint64(1)
    weights = mix(np.arange(int(sizes.max()), dtype=np.uint64))
    hashes = mix(np.add.reduceat(letters * weights[within], first) + sizes.astype(np.uint64))
    return hashes, np.diff(np.searchsorted(begins, bounds))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of hashed shingles of each text.

    A text with fewer than five words is one shingle; null texts and texts
    without words have an empty set.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + STRETCH, "right")) - 1)
        bounds = offsets[low : high + 1] - offsets[low]
        words, counts = word_hashes(data[offsets[low] : offsets[high]], bounds)
        runs = sum((words[k : len(words) - WORDS + 1 + k] * PLACES[k] for k in range(WORDS)), np.uint64(WORDS)) if len(words) >= WORDS else None
        start = 0
        for count in counts.tolist():
            if count >= WORDS:
                yield np.unique(mix(runs[start : start + count - WORDS + 1]))
            elif count:
                yield mix((words[start : start + count] * PLACES[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)
            start += count
        low = high
