"""CRC-32 of many stretches of a byte array at once.

The CRC is linear: apart from a constant for the length, it is the exclusive or of one
contribution for each byte, which depends only on the byte and its distance from the
end of the stretch. A table holds these contributions for distances below DEPTH. Longer
stretches are folded in blocks of that many bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

DEPTH = 256
BYTES_AT_ONCE = 1 << 20
ONES = 0xFFFFFFFF


@cache
def tables() -> tuple[np.ndarray, np.ndarray]:
    """The contribution of each byte at each distance, flat, and the CRC of so many zero bytes."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], np.uint32)
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ lengths[1]
    rows = [one]
    for _ in range(DEPTH - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ one[rows[-1] & np.uint32(255)])
    return np.concatenate(rows), lengths


def _contributions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The exclusive or of the contributions of each stretch's bytes; none is empty or longer than DEPTH."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(first[-1] + sizes[-1]) + np.repeat(starts - first, sizes)
    distance = np.repeat(ends - 1, sizes) - at
    return np.bitwise_xor.reduceat(tables()[0][(distance << 8) | data[at]], first)


def _long(data: np.ndarray, start: int, end: int) -> int:
    """The CRC of a stretch longer than DEPTH: its first part, then whole blocks."""
    table, lengths = tables()
    head = start + (end - start - 1) % DEPTH + 1
    edges = np.arange(head, end + 1, DEPTH)
    slices = zip(*(np.array_split(x, len(edges) * DEPTH // BYTES_AT_ONCE + 1) for x in (np.append(start, edges[:-1]), edges)), strict=True)
    parts = [p for starts, ends in slices for p in _contributions(data, starts, ends).tolist()]
    moves = table.reshape(DEPTH, 256)[DEPTH - 4 :][::-1].tolist()
    state = parts[0] ^ int(lengths[head - start]) ^ ONES
    for part in parts[1:]:
        state = part ^ moves[0][state & 255] ^ moves[1][state >> 8 & 255] ^ moves[2][state >> 16 & 255] ^ moves[3][state >> 24]
    return state ^ ONES


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch `data[start:end]`; none may be empty."""
    sizes = ends - starts
    found = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(sizes <= DEPTH)
    for part in np.split(short, np.flatnonzero(np.diff(np.cumsum(sizes[short]) // BYTES_AT_ONCE)) + 1):
        found[part] = _contributions(data, starts[part], ends[part]) ^ tables()[1][sizes[part]]
    for i in np.flatnonzero(sizes > DEPTH):
        found[i] = _long(data, int(starts[i]), int(ends[i]))
    return found


def text_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts in groups of whole texts, each (bytes, bounds): text i is bytes[bounds[i]:bounds[i + 1]].

    A group ends about every BYTES_AT_ONCE bytes. There are no NULL texts.
    """
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    full = np.flatnonzero(np.diff((bounds - bounds[0]) // BYTES_AT_ONCE)) + 1
    edges = np.unique(np.concatenate([[0], full, [len(texts)]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]


def runs(kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of the stretches of bytes of one kind other than 0 that lie within a text."""
    new = np.ones(len(kinds) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[bounds] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    some = kinds[starts] != 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[some], ends[some]
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1
