"""Whole-column word hashing for text operators that run inside Arrow tasks.

A word is a longest run of characters other than the space and the ASCII
controls tab to carriage return, with A-Z lower-cased. Words are hashed to 64
bits straight from the UTF-8 bytes of an Arrow column, without making a Python
string for each: a word's hash is a polynomial of its bytes modulo 2**64, mixed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
CHUNK = 1 << 18

_bytes = np.arange(256, dtype=np.uint8)
IS_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
IS_PUNCTUATION = (_bytes < 128) & ~np.isin(_lower, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8))
# One random number for each byte, equal for both cases of A-Z.
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_lower]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.ones(1, dtype=np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % 2**64
    return out[:n]


_powers = {base: powers(base, CHUNK) for base in (BASE, BASE_INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    return _powers[base][:n] if n <= CHUNK else powers(base, n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in a row, and where each row starts (one more at
    the end). A null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(column: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start of each word, index of the first word of each row and one more).
    ``between`` tells for each byte value whether it stands between words."""
    data, rows = text_bytes(column)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    space = between[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[rows[:-1][rows[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    return data, starts, np.searchsorted(starts, rows)


def hash_words(column: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word in order, index of the first word of each row
    and one more at the end). Null and empty rows have no words."""
    data, starts, rows = word_starts(column, between)
    byte_value = BYTE_VALUE * ~between
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, begin + CHUNK, side="left")) - 1)
        end = starts[last] if last < len(starts) else len(data)
        values = byte_value[data[begin:end]] * _power(BASE, end - begin)
        at = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(values, at) * _power(BASE_INVERSE, int(at[-1]) + 1)[at]
        first = last
    return mixed(hashes), rows


def hash_beginnings(column: pa.Array, length: int, between: np.ndarray = IS_SPACE) -> np.ndarray:
    """64-bit hash of the first ``length`` bytes (or all) of each word, in the
    order of ``hash_words``; unlike the hash of a whole word of those bytes."""
    data, starts, _ = word_starts(column, between)
    ends = np.append(starts[1:], len(data))
    hashes, inside = np.full(len(starts), length, dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for k, factor in enumerate(powers(BASE, length)):
        at = np.minimum(starts + k, len(data) - 1)
        inside &= (starts + k < ends) & ~between[data[at]]
        hashes += BYTE_VALUE[data[at]] * factor * inside
    return mixed(hashes)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, sorted; fewer words count
    as one run, and no words have none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(len(words), size), dtype=np.uint64)
    for k, factor in enumerate(powers(BASE, size + 1)[1:][:len(words)]):
        total += words[k:k + n] * factor
    return np.unique(mixed(total))
