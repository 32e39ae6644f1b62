"""Splitting whole texts into words and hashing the words, many at a time.

A text is handled as UTF-8 bytes.  ``hash_words`` gives every word a 64-bit
hash with a few numpy operations per byte, so no Python object is made per
word.  Long inputs are worked through in pieces cut at a separator, which
keeps memory at a small multiple of the piece, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: A-Z become a-z; every other byte stays.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Space, tab, newline, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Everything in ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    return mix(a * _BASE + b)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


@lru_cache(maxsize=4)
def _byte_values(separators: bytes) -> np.ndarray:
    """A random-looking value per byte, the same for both cases of a letter, 0 for separators."""
    values = mix(np.frombuffer(LOWER, np.uint8).astype(np.uint64) + np.uint64(1))
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: np.uint64) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(_INVERSE)


def pieces(data: bytes, separators: bytes, size: int = PIECE_BYTES) -> Iterator[tuple[int, bytes]]:
    """``data`` in parts of about ``size`` bytes, cut after a separator, with their offsets."""
    start = 0
    while len(data) - start > size:
        end = max(data.rfind(bytes([b]), start, start + size) for b in separators) + 1
        if end <= start:
            ends = [at for b in separators if (at := data.find(bytes([b]), start + size)) >= 0]
            if not ends:
                break
            end = min(ends) + 1
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def hash_words(data: bytes, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word, letters A-Z taken as a-z."""
    values = _byte_values(separators)
    found = []
    for offset, piece in pieces(data, separators):
        if not piece:
            continue
        v = values[np.frombuffer(piece, np.uint8)]
        inside = np.zeros(len(v) + 2, np.int8)
        inside[1:-1] = v != 0
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        size = PIECE_BYTES if len(v) <= PIECE_BYTES else 1 << len(v).bit_length()
        power, inverse = _powers(size)
        sums = np.zeros(len(v) + 1, np.uint64)
        np.cumsum(v * power[: len(v)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        found.append((hashes, starts + offset, ends + offset))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def blocks(texts: list[str | None], size: int = PIECE_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of texts joined by newlines: first index, end index, bytes, and where each text begins.

    A run ends once it has ``size`` bytes, so it holds at most one long text.
    """
    first, parts, begins, total = 0, [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        parts.append(data)
        begins.append(total)
        total += len(data) + 1
        if total >= size:
            yield first, i + 1, b"\n".join(parts), np.array(begins, np.int64)
            first, parts, begins, total = i + 1, [], [], 0
    if parts:
        yield first, len(texts), b"\n".join(parts), np.array(begins, np.int64)
