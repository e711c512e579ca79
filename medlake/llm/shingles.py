"""Sets of word shingles, as sorted 52-bit hashes per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from medlake.llm import arrays

SHINGLE_WORDS = 5
_HASH_BITS = np.uint64(52)
_ROWS = 1 << 12
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: row range, distinct shingle hashes in order, and the
    first hash of every document with the total at the end.

    A-Z count as lower case. A text of fewer words is one shingle; one without
    words has an empty set."""
    data, offsets = arrays.text_buffer(texts)
    for begin, end in arrays.slices(offsets):
        for a in range(begin, end, _ROWS):
            b = min(a + _ROWS, end)
            part = _LOWER[data[offsets[a] : offsets[b]]]
            starts, ends, first = arrays.word_spans(part, offsets[a : b + 1] - offsets[a])
            hashes = arrays.running(arrays.span_hash(arrays.running_bytes(part), starts, ends))
            sizes = np.diff(first)
            many = np.where(sizes < words, np.minimum(sizes, 1), sizes - words + 1)
            doc = np.repeat(np.arange(b - a), many)
            at = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + first[doc]
            grams = arrays.span_hash(hashes, at, np.minimum(at + words, first[doc + 1]))
            packed = np.sort((doc.astype(np.uint64) << _HASH_BITS) | (grams >> np.uint64(12)))
            packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
            bounds = np.searchsorted(packed, np.arange(b - a + 1, dtype=np.uint64) << _HASH_BITS)
            yield a, b, packed & np.uint64((1 << 52) - 1), bounds
