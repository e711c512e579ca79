"""Benchmark passages in documents, also slightly edited ones.

A benchmark item leaks where a stretch of a document can be turned into it by
changing, adding or dropping at most a fifth of its words; an item of three to
five words must be there unchanged. One or two words stand in any prose, so such an
item leaks only where it is a whole document. Three steps find the places:

1. So few edits leave three neighbouring words of the item intact, so only
   item-sized windows around such a triple need a look. Nothing else can match.
   Triples that many items share are left out where an item has enough rarer ones.
2. Random walks (the CGK embedding) turn item and window into sequences whose
   Hamming distance follows their edit distance: a walk emits the word it stands
   on and moves on or stays, as a coin thrown for that step and word says, so
   two walks fall into step again after an inserted or missing word. Pairs that
   agree on the sampled places of any of WALKS walks stay.
3. The word edit distance of those pairs is computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import fields, over_batches, read

EDIT_SHARE = 0.2
#: With two sampled places, 24 walks keep over 99 % of pairs that agree in half
#: of all places, which is about what a fifth of edited words leaves.
WALKS = 24
PLACES = 2
GRAM = 3
#: Benchmark text that a task holds at a time; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20
#: Windows compared at a time.
WINDOWS = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FILTER_BITS = np.uint64(64 - 22)


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: row range, word hashes (A-Z as a-z), and first words."""
    data, offsets = arrays.text_buffer(texts)
    for a, b in arrays.slices(offsets):
        part = _LOWER[data[offsets[a] : offsets[b]]]
        starts, ends, first = arrays.word_spans(part, offsets[a : b + 1] - offsets[a])
        yield a, b, arrays.span_hash(arrays.running_bytes(part), starts, ends), first


def _grams(words: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(words) - GRAM + 1))
    return arrays.span_hash(arrays.running(words), at, at + GRAM)


def _matches(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in `values` and a place in the sorted `known` that hold the same."""
    low, high = (np.searchsorted(known, values, side=s) for s in ("left", "right"))
    many = high - low
    return np.repeat(np.arange(len(values)), many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


def _rare(alike: np.ndarray, first: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """For each item, how common its triples may be to hold `needed` that don't overlap.

    `alike` counts the equal triples in all items for the triple at each word.
    An edit breaks only one of several triples that don't overlap, so one more
    than the allowed edits suffice to find the item."""
    limits, waiting, limit = np.zeros(len(needed), np.int64), np.flatnonzero(needed), 1
    places = np.append(np.arange(len(alike)), np.full(GRAM + 1, len(alike)))
    while len(waiting):
        after = places.copy()
        after[: len(alike)][alike > limit] = len(alike)
        after = np.minimum.accumulate(after[::-1])[::-1]
        at, left, short = first[waiting], needed[waiting].copy(), np.zeros(len(waiting), bool)
        active = np.arange(len(waiting))
        while len(active):
            at[active] = after[at[active]] + GRAM
            short[active] = at[active] > first[waiting[active] + 1]
            left[active] -= 1
            active = active[~short[active] & (left[active] > 0)]
        limits[waiting[~short]] = limit
        waiting, limit = waiting[short], 2 * limit
    return limits


@dataclass
class Items:
    """Benchmark items as word sequences, with an index of their word triples."""

    words: np.ndarray
    first: np.ndarray
    edits: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    filter: np.ndarray
    #: Hashes of the items too short for a triple, and their numbers.
    short: np.ndarray
    short_item: np.ndarray

    @classmethod
    def of(cls, texts: list[str], edit_share: float = EDIT_SHARE) -> Items:
        parts = list(_words(pa.array(texts, pa.large_string())))
        words = np.concatenate([p[2] for p in parts]) if parts else np.zeros(0, np.uint64)
        sizes = np.concatenate([np.diff(p[3]) for p in parts]) if parts else np.zeros(0, np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        # so many edits always leave an intact triple
        edits = np.maximum(np.minimum((edit_share * sizes).astype(np.int64), (sizes - GRAM) // GRAM), 0)
        at = np.arange(max(0, len(words) - GRAM + 1))
        item = np.searchsorted(first, at, side="right") - 1
        inside = at + GRAM <= first[item + 1]
        grams, item, at = _grams(words)[inside], item[inside], at[inside]
        _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
        alike = np.full(len(words), np.iinfo(np.int64).max)
        alike[at] = count[which]
        rare = alike[at] <= _rare(alike, first, np.where(sizes >= GRAM, edits + 1, 0))[item]
        grams, item, at = grams[rare], item[rare], at[rare]
        order = np.argsort(grams, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[grams >> _FILTER_BITS] = True
        short, short_item = _short(words, first)
        by_hash = np.argsort(short, kind="stable")
        return cls(
            words, first, edits, grams[order], item[order], (at - first[item])[order], seen,
            short[by_hash], short_item[by_hash],
        )


def _short(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of each text that has words, but too few for a triple."""
    sizes = np.diff(first)
    at = np.flatnonzero((sizes > 0) & (sizes < GRAM))
    return arrays.span_hash(arrays.running(words), first[at], first[at + 1]), at


def _walked(words: np.ndarray, begin: np.ndarray, size: np.ndarray, places: np.ndarray, walk: int) -> np.ndarray:
    """Words that a random walk emits at the given steps, over several stretches."""
    at, out = np.zeros(len(begin), np.int64), np.zeros(places.shape, np.uint64)
    padded = np.append(words, np.uint64(0))
    for step in range(int(places.max(initial=-1)) + 1):
        here = padded[np.where(at < size, np.minimum(begin + at, len(words)), len(words))]
        out[places == step] = np.broadcast_to(here[:, None], places.shape)[places == step]
        at += (arrays.mix(here + np.uint64(walk * 100_003 + step)) >> np.uint64(63)).astype(np.int64)
    return out


def _similar(items: Items, item: np.ndarray, words: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pairs that agree in the sampled places of one walk at least."""
    n = np.diff(items.first)[item]
    left, agree = np.arange(len(item)), np.zeros(len(item), bool)
    for walk in range(WALKS):
        if not len(left):
            break
        share = np.random.default_rng(walk).random(PLACES)
        places = (share * 2 * n[left][:, None]).astype(np.int64)
        a = _walked(items.words, items.first[item[left]], n[left], places, walk)
        b = _walked(words, begin[left], size[left], places, walk)
        same = (a == b).all(1)
        agree[left[same]] = True
        left = left[~same]
    return agree


def _edits(item: np.ndarray, words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least edits that turn part of each stretch [begin, end) into the item."""
    steps = np.arange(len(item) + 1)
    row = np.tile(steps, (len(begin), 1))
    best = row[:, -1].copy()
    for i in range(int((end - begin).max(initial=0))):
        inside = begin + i < end
        word = words[np.minimum(begin + i, len(words) - 1)]
        new = np.minimum(row + 1, len(item) + 1)
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (item[None, :] != word[:, None]))
        new[:, 0] = 0
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        best = np.where(inside, np.minimum(best, row[:, -1]), best)
    return best


def _windows(words: np.ndarray, first: np.ndarray, items: Items) -> np.ndarray:
    """Text, item, first word and size of the windows that are similar to an item."""
    sizes, grams = np.diff(items.first), _grams(words)
    hit = np.flatnonzero(items.filter[grams >> _FILTER_BITS])
    many = np.searchsorted(items.grams, grams[hit], side="right") - np.searchsorted(items.grams, grams[hit])
    hit, many = hit[many > 0], many[many > 0]
    found = [np.zeros((4, 0), np.int64)]
    for part in np.split(hit, np.flatnonzero(np.diff(np.cumsum(many) // WINDOWS)) + 1):
        place, entry = _matches(items.grams, grams[part])
        place, item = part[place], items.item[entry]
        doc = np.searchsorted(first, place, side="right") - 1
        fits = place + GRAM <= first[doc + 1]
        doc, item, begin = np.unique(np.stack([doc, item, place - items.offset[entry]])[:, fits], axis=1)
        begin = np.maximum(begin, first[doc])
        size = np.minimum(sizes[item], first[doc + 1] - begin)
        near = (size >= sizes[item] - items.edits[item]) & (size > 0)
        near[near] = _similar(items, item[near], words, begin[near], size[near])
        found.append(np.stack([doc, item, begin, size])[:, near])
    return np.unique(np.concatenate(found, axis=1), axis=1)


def leaks(texts: pa.Array, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Row of the text, item number, first word of the window and edits of each
    leak, the closest one for a text and item."""
    sizes = np.diff(items.first)
    for a, _, words, first in _words(texts):
        whole, doc = _short(words, first)
        place, entry = _matches(items.short, whole)
        yield doc[place] + a, items.short_item[entry], np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        doc, item, begin, _ = _windows(words, first, items)
        edits = items.edits[item]
        found = np.zeros(len(doc), np.int64)
        order = np.argsort(item, kind="stable")
        for pairs in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
            i = item[pairs[0]]
            from_word = np.maximum(begin[pairs] - edits[pairs], first[doc[pairs]])
            to_word = np.minimum(begin[pairs] + sizes[i] + edits[pairs], first[doc[pairs] + 1])
            found[pairs] = _edits(items.words[items.first[i] : items.first[i + 1]], words, from_word, to_word)
        close = np.flatnonzero(found <= edits)
        close = close[np.lexsort((begin[close], found[close], item[close], doc[close]))]
        one = np.unique(np.stack([doc[close], item[close]]), axis=1, return_index=True)[1] if len(close) else close
        close = close[one]
        yield doc[close] + a, item[close], begin[close] - first[doc[close]], found[close]


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The distinct texts of the benchmark in parts that fit into a task."""
    known = benchmark.select("text").where("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for i in range(blocks):
        yield [r["text"] for r in known.where(F.expr(f"pmod(xxhash64(text), {blocks}) = {i}")).orderBy("text").collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word (of the window, from 0) and n_edits of every
    benchmark item found in a document, once for each document and item.

    Words are runs without ASCII white space, A-Z in lower case. Null and empty
    texts hold no item and are none; repeated rows of either table report each."""
    texts = docs.select("doc_id", "text")
    schema = fields(texts, "doc_id", "first_word long, n_edits long, item_text string")
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        items, keys = Items.of(block), [hashlib.sha256(t.encode()).hexdigest() for t in block]

        def work(batch: pa.RecordBatch, items: Items = items, keys: list[str] = keys) -> Iterator[pa.RecordBatch]:
            names = pa.array(keys)
            for row, item, word, edits in leaks(batch["text"], items):
                columns = [batch["doc_id"].take(pa.array(row)), word, edits, names.take(pa.array(item))]
                yield pa.record_batch(dict(zip(schema.names, columns, strict=True)))

        out = out.unionByName(over_batches(texts, work, schema))
    named = benchmark.select("item_id", F.sha2("text", 256).alias("item_text"))
    return out.join(named, "item_text").select("doc_id", "item_id", "first_word", "n_edits")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, columns unchanged."""
    for block in item_blocks(benchmark):
        docs = docs.where(~_leaking(Items.of(block))(docs["text"]))
    return docs


def _leaking(items: Items) -> Callable:
    @F.pandas_udf("boolean")
    def leaking(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), bool)
        for row, *_ in leaks(pa.array(texts, pa.large_string()), items):
            out[row] = True
        return pd.Series(out)

    return leaking


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All places where documents hold benchmark items."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
