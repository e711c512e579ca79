"""Vectorised text primitives used inside tasks, over whole Arrow batches.

A batch of texts is one byte array with document offsets. Words, lines and
fixed-length strings are spans of that array, and every span's hash comes from
one running polynomial sum, so no Python loop touches single words or bytes.
Slices keep the working arrays small; a text longer than a slice is processed
whole, in a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_byte_values = [np.random.default_rng(i).integers(1, 2**63, 256, dtype=np.uint64) for i in range(2)]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and offsets (one more than rows); a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.dtype(np.int64 if wide else np.int32)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about `limit` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a base modulo 2**64, and of its inverse."""
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        base = _BASES[which]
        have = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (base, pow(base, -1, 2**64))
        )
        if size <= 2 * SLICE_BYTES:  # the tables of a very long text aren't kept
            _powers[which] = have
    return have


def running(values: np.ndarray, which: int = 0) -> np.ndarray:
    """Prefix sums from which `span_hash` reads the hash of any span."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1, which)[0][: len(values)], out=total[1:])
    return total


def byte_values(data: np.ndarray, which: int = 0) -> np.ndarray:
    """One fixed 64-bit value for each byte."""
    return _byte_values[which][data]


def running_bytes(data: np.ndarray, which: int = 0) -> np.ndarray:
    return running(byte_values(data, which), which)


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of the summed values."""
    return mix((total[ends] - total[starts]) * powers(len(total), which)[1][starts] + (ends - starts).astype(np.uint64))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _WORD_BYTE, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space, or of the
    bytes that `in_word` marks), and the first word of every document with the
    total at the end. `cuts` marks bytes before which a word is cut as well."""
    if not len(data):
        z = np.zeros(0, np.int64)
        return z, z, np.zeros(len(offsets), np.int64)
    word = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= ~word[:-1] | ~word[1:]
    edge[0] = edge[-1] = True
    if cuts is not None:
        edge[:-1] |= cuts
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values (len(values) - width + 1 of them)."""
    if len(values) < width:
        return values[:0]
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, separator: int) -> list[bytes]:
    """Each document's spans joined by a one-byte separator; `first` holds the
    first span of every document with the total at the end."""
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    out = np.full(at[-1], separator, np.uint8)
    out[inside] = data[np.cumsum(change[:-1]) > 0]
    whole, bounds = out.tobytes(), at[first]
    return [whole[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines between newlines (an empty text is one empty
    line), and the first line of every document with the total at the end."""
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, offsets[1:]]))
    return starts, ends, np.searchsorted(newlines, offsets) + np.arange(len(offsets))
