"""Anchors for finding long repeated passages without comparing documents.

A passage is `length` units long (words or bytes). Winnowing picks, in every
passage-long window, the shorter gram with the smallest hash as its anchor, so
two equal windows always have equal anchors at equal offsets. Only anchors that
occur twice can lie in a repeated window; everything else is dropped after one
count. Where all occurrences of an anchor have equal surroundings, all windows
around it are repeated; that settles the inside of plain copies at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import same_document


def window_minima(values: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Hash of the gram at each unit, and the smallest such hash in the window
    that starts at each unit (0 where the document ends within the window).

    `values` holds one 64-bit value per unit, `first` each document's first
    unit with the total at the end."""
    n = len(values) - length + 1
    if n < 1:
        empty = np.zeros(0, np.uint64)
        return empty, empty
    total = arrays.running(values)
    at = np.arange(len(values) - gram + 1)
    grams = arrays.span_hash(total, at, at + gram) | np.uint64(1)
    minima = arrays.sliding_min(grams, length - gram + 1)
    # a window may not reach past its document's end
    minima[~starts_inside(first, length, n)] = 0
    return grams, minima


def starts_inside(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first n units start a window within their own document."""
    change = np.zeros(first[-1] + 1, np.int32)
    sizes = np.diff(first)
    has = sizes >= length
    np.add.at(change, first[:-1][has], 1)
    np.add.at(change, first[1:][has] - length + 1, -1)
    return np.cumsum(change)[:n] > 0


def anchors(values: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Unit, document, gram hash and surroundings hash of each anchor."""
    grams, minima = window_minima(values, first, length, gram)
    reach = length - gram
    if not len(minima):
        z = np.zeros(0, np.int64)
        return z, z, z.view(np.uint64), z.view(np.uint64)
    padded = np.concatenate([np.zeros(reach, np.uint64), minima, np.zeros(reach, np.uint64)])
    highest = ~arrays.sliding_min(~padded, reach + 1)
    at = np.flatnonzero(highest[: len(grams)] == grams[: len(highest)])
    doc = np.searchsorted(first, at, side="right") - 1
    low = np.maximum(at - reach, first[doc])
    high = np.minimum(at + length, first[doc + 1])
    around = arrays.span_hash(arrays.running(values, 1), low, high, 1) ^ arrays.mix((at - low).astype(np.uint64))
    return at, doc, grams[at], around


def repeated_anchors(found: DataFrame) -> DataFrame:
    """Of anchors (doc_id, text_key, unit, gram, around), those whose gram
    occurs twice, with its count `n` and its `first` place. `singly` is false
    where all surroundings of the gram agree: then all windows around it are
    repeated and none needs a look."""
    grams = (
        found.groupBy("gram")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("around").alias("low"),
            F.max("around").alias("high"),
            F.min(place("unit")).alias("first"),
        )
        .where("n > 1")
        .select("gram", "n", "first", (F.col("low") != F.col("high")).alias("singly"))
    )
    return found.join(grams, "gram").drop("around")


def place(unit: str) -> Column:
    """Where something stands in the corpus, ordered by document and position."""
    return F.struct("doc_id", "text_key", F.col(unit).alias("unit"))


def per_document(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per document with the list of its rows (as many as it has anchors
    or windows at most)."""
    return rows.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*columns)).alias("found"))


def with_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    return docs.join(found, same_document(docs, found), how).select(
        docs["doc_id"], docs["text_key"], docs["text"], found["found"]
    )


def covered(first: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Units covered by windows that start at document units low to high."""
    begin = first[doc] + np.maximum(low, 0)
    end = np.minimum(first[doc] + high, first[doc + 1] - length) + length
    change = np.zeros(first[-1] + 1, np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change)[:-1] > 0


def windows_of(
    grams: np.ndarray, minima: np.ndarray, at: np.ndarray, length: int, gram: int
) -> np.ndarray:
    """Starts of the windows whose smallest gram is that of an anchor in `at`."""
    chosen = np.full(len(grams), ~np.uint64(0))
    chosen[at] = grams[at]
    return np.flatnonzero((arrays.sliding_min(chosen, length - gram + 1) == minima) & (minima > 0))
