"""Vectorised scanning of text columns inside tasks.

Texts are read as UTF-8 bytes straight from Arrow buffers, about a megabyte
at a time, so a task's memory follows its longest single text and not the
size of the batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
#: ASCII white space; words are the runs between.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_WRAP = 1 << 64
_powers: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(separators: bytes = SPACES, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte, 0 for separators."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def letter_codes() -> np.ndarray:
    """Codes under which words are runs of letters, in either case."""
    others = bytes(b for b in range(128) if not chr(b).isalpha())
    return byte_codes(others, fold_case=True)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, _WRAP))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES):
    """Yield ``(first row, end row, bytes, starts)`` over a string column.

    ``starts`` has one entry more than there are rows; a null text is empty.
    A text longer than ``limit`` gets a chunk of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, starts: np.ndarray, codes: np.ndarray):
    """Words of a chunk as arrays ``(row, hash, begin, end)`` in text order.

    Words never cross texts.  Equal words have equal hashes in every chunk.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    coded = codes[data]
    inside = coded != 0
    edges = starts[(starts > 0) & (starts < n)]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(coded * up[:n], out=total[1:])
    value = mix64((total[end] - total[begin]) * down[begin])
    return np.searchsorted(starts, begin, "right") - 1, value, begin, end


def runs(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices of many runs one after another: begin, begin + 1, ..., for each."""
    total = np.cumsum(length)
    if not len(total) or not total[-1]:
        return np.zeros(0, np.int64)
    return np.repeat(begin - (total - length), length) + np.arange(total[-1])


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``[begin, end)``; equal spans have equal hashes."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix64((total[end] - total[begin]) * down[begin])


def span_starts(data: np.ndarray, size: int, codes: np.ndarray) -> np.ndarray:
    """Hashes of the ``size`` bytes from each place on."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix64((total[size:] - total[:-size]) * down[: len(data) - size + 1])


def shingles(row: np.ndarray, value: np.ndarray, size: int):
    """Hashes of all runs of ``size`` words of one text, with their first word's index."""
    count = len(value) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    joined = np.zeros(count, np.uint64)
    for k in range(size):
        joined *= np.uint64(_BASE)
        joined += value[k : k + count]
    first = np.flatnonzero(row[:count] == row[size - 1 :])
    return first, mix64(joined[first])
