"""Hashes of words and word shingles, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 20  # bytes hashed at a time
_PART = 1 << 22  # bytes of texts whose words are held at a time
_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses modulo 2**64
_BYTE_HASH = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]  # A-Z count as a-z

#: White space separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, np.uint8)
WHITE[:] = 1
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0

#: The same, but runs of ASCII punctuation are words of their own.
WHITE_AND_MARKS = WHITE.copy()
WHITE_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SEGMENT, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS["up"], _POWERS["down"] = _powers(_STEP), _powers(pow(_STEP, -1, 2**64))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parts(column: pa.Array) -> Iterator[pa.Array]:
    """Slices of a string column of a few MB each, so that memory does not grow with a batch."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(column):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + _PART, "right")))
        yield column.slice(begin, end - begin)
        begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the bounds of each text's words.

    ``kinds`` gives each byte's class: 0 separates, and a change of class starts a word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = kinds[data]
    first = kind != 0
    first[1:] &= kind[1:] != kind[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = kind[heads] != 0
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    up, down = _power_tables()
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = int(np.searchsorted(ends, begin + _SEGMENT, "right"))
        if j > i:
            value = _BYTE_HASH[data[begin:ends[j - 1]]] * up[:ends[j - 1] - begin]
            value[kind[begin:ends[j - 1]] == 0] = 0
            at = starts[i:j] - begin
            hashes[i:j] = np.add.reduceat(value, at) * down[at]
        else:  # one word longer than a segment
            j, total, factor = i + 1, 0, 1
            for at in range(begin, ends[i], _SEGMENT):
                part = data[at:min(at + _SEGMENT, ends[i])]
                value = _BYTE_HASH[part] * up[:len(part)]
                value[kind[at:at + len(part)] == 0] = 0
                total += int(value.sum(dtype=np.uint64)) * factor
                factor = factor * pow(_STEP, _SEGMENT, 2**64) % 2**64
            hashes[i] = total % 2**64
        i = j
    return mix(hashes), np.searchsorted(starts, bounds)


def _chain(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(hashes * np.uint64(_STEP) + word)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``n`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for part in parts(column):
        words, bounds = word_hashes(*text_bytes(part))
        runs = np.full(max(len(words) - n + 1, 0), n, np.uint64)
        for k in range(n if len(runs) else 0):
            runs = _chain(runs, words[k:len(words) - n + 1 + k])
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= n:
                yield np.unique(runs[begin:end - n + 1])
            else:
                short = np.full(min(end - begin, 1), end - begin, np.uint64)
                for k in range(begin, end):
                    short = _chain(short, words[k:k + 1])
                yield short
