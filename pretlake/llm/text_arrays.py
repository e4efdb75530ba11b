"""Words and rolling hashes computed over the UTF-8 buffers of Arrow string columns.

Tasks work on slices of about a megabyte of text at a time, so the 64-bit
arrays derived from a batch stay small however long its documents are.
Words are maximal runs of bytes outside ASCII white space; UTF-8 never uses
those byte values inside a longer character, so bytes and characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: For bytes.translate: letters in lower case, digits and characters beyond ASCII stay; all else becomes a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2^64, kept for later slices."""
    if len(_powers[base]) < n:
        steps = np.full(n + n // 4 + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range; a bijection."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span of symbols follows in constant time."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols in each [start, end), wherever the span stands."""
    return scrambled((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive symbols."""
    n = len(sums) - size
    if n <= 0:
        return np.empty(0, np.uint64)
    return scrambled((sums[size:] - sums[:n]) * _power(_INVERSE, n))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), starts


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each, at least one row."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the range of its words.

    ``offsets`` are the rows' bounds in ``data``, starting at 0.
    """
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(running_sums(byte_symbols(data)), starts, ends)


def packed(*columns: np.ndarray) -> bytes:
    """Equally long integer columns as bytes, each byte position stored together:
    high bytes of small numbers repeat and shuffles compress them away."""
    parts = [np.uint32(len(columns[0])).tobytes()]
    for c in columns:
        parts.append(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes())
    return b"".join(parts)


def unpacked(blobs: list[bytes], *kinds: type) -> list[np.ndarray]:
    """The columns of several packed blocks, joined in order."""
    found: list[list[np.ndarray]] = [[np.empty(0, k)] for k in kinds]
    for blob in blobs:
        n, at = int(np.frombuffer(blob, np.uint32, 1)[0]), 4
        for column, kind in zip(found, kinds, strict=True):
            size = np.dtype(kind).itemsize
            planes = np.frombuffer(blob, np.uint8, n * size, at).reshape(size, n)
            column.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
            at += n * size
    return [np.concatenate(c) for c in found]
