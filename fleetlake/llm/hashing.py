"""Hashes of the words and word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes and texts hashed together; a longer text goes alone.
CHUNK_BYTES, CHUNK_TEXTS = 1 << 21, 1 << 11
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number modulo 2^64, and their inverses."""
    if len(_POWERS[0]) <= n:
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            run = np.full(n + 1, base, np.uint64)
            run[0] = 1
            _POWERS[i] = np.multiply.accumulate(run)
    return _POWERS[0][:n + 1], _POWERS[1][:n + 1]


def chunks(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, starts) of runs of texts; text i of a run is bytes[starts[i]:starts[i + 1]]."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
        end = min(max(end, row + 1), row + CHUNK_TEXTS, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z lower-cased, and the text it stands in."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~first[1:]
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = powers(len(data))
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * inverse[begin]), np.searchsorted(starts, begin, "right") - 1


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words as 52-bit hashes, ascending within each text, and the texts' set sizes.

    A text with fewer words has them all as its only shingle; one without words has none.
    """
    n = len(starts) - 1
    words, text = word_hashes(data, starts)
    counts = np.bincount(text, minlength=n)
    hashed = np.zeros(len(words), np.uint64)
    for k in range(size):
        part = words[k:] * np.uint64(pow(int(_BASE), 2 * k + 1, 1 << 64))
        hashed[:len(part)] += np.where(text[k:] == text[:len(part)], part, np.uint64(0))
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[text]
    hashed = hashed[place <= np.maximum(counts - size, 0)[text]]
    text = text[place <= np.maximum(counts - size, 0)[text]]
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (mix(hashed) >> np.uint64(12)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << 52) - 1), np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=n)
