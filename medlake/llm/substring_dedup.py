"""Removal of word passages that occur more than once, by seed and extension.

Seeds are winnowed anchors (see `repeats`): documents meet where they share one.
From each shared seed the match is extended to both sides. Where all documents
that share a seed also agree on everything a passage around it can reach, the
whole reach is a match; elsewhere each passage-long window around the seed is
matched by its hash, which also finds matches between any two of many
documents without comparing pairs. Overlapping windows merge into maximal
repeats.

Grams and windows are compared by two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.llm import arrays, repeats
from medlake.llm.documents import fields, keyed, over_batches, read

PASSAGE_WORDS = 35


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Row range, bytes, word spans, first words and word hashes of each slice."""
    data, offsets = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = arrays.word_spans(part, offsets[a : b + 1] - offsets[a])
        yield a, b, part, starts, ends, first, arrays.span_hash(arrays.running_bytes(part), starts, ends)


def _seeds(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for a, _, _, _, _, first, words in _sliced(batch):
        at, doc, grams, around = repeats.anchors(words, first, length, gram)
        rows = pa.array(doc + a)
        yield pa.record_batch(
            [
                batch["doc_id"].take(rows),
                batch["text_key"].take(rows),
                pa.array((at - first[doc]).astype(np.int32)),
                pa.array(grams.view(np.int64)),
                pa.array(around.view(np.int64)),
            ],
            ["doc_id", "text_key", "unit", "gram", "around"],
        )


def _extended(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The windows whose smallest gram is one of the seeds found in the document."""
    found = batch["found"]
    for a, b, _, _, _, first, words in _sliced(batch):
        grams, minima = repeats.window_minima(words, first, length, gram)
        seeds = found.slice(a, b - a)
        doc = np.repeat(np.arange(b - a), np.asarray(seeds.value_lengths()))
        seed = first[doc] + np.asarray(seeds.flatten().field("unit"))
        at = repeats.windows_of(grams, minima, seed, length, gram)
        doc = np.searchsorted(first, at, side="right") - 1
        rows = pa.array(doc + a)
        window = arrays.span_hash(arrays.running(words, 1), at, at + length, 1)
        yield pa.record_batch(
            [
                batch["doc_id"].take(rows),
                batch["text_key"].take(rows),
                pa.array((at - first[doc]).astype(np.int32)),
                pa.array(minima[at].view(np.int64)),
                pa.array(window.view(np.int64)),
            ],
            ["doc_id", "text_key", "unit", "gram", "window"],
        )


def _without(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    found = batch["found"]
    for a, b, part, starts, ends, first, _ in _sliced(batch):
        ranges = found.slice(a, b - a)
        sizes = np.asarray(ranges.value_lengths().fill_null(0))
        low, high = (np.asarray(ranges.flatten().field(x)) for x in ("low", "high"))
        gone = repeats.covered(first, np.repeat(np.arange(b - a), sizes), low, high, length)
        kept = np.concatenate([[0], np.cumsum(~gone)])[first]
        texts = arrays.joined(part, starts[~gone], ends[~gone], kept, 0x20)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
        yield pa.record_batch(
            [
                batch["doc_id"].slice(a, b - a),
                pa.array(np.diff(first)),
                pa.array(removed.astype(np.int64)),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, gram: int = 0) -> DataFrame:
    """Drop every word covered by a `length`-word window found more than once.

    Words are runs without ASCII white space, compared exactly. All occurrences
    go, also those within one document, judged on the texts as they came.
    Returns doc_id, n_words, n_removed and text (kept words joined by one
    space), one row per input row. A null or empty text has no words; rows that
    repeat a doc_id are separate documents, so a repeated row of `length` words
    or more loses them all. Other columns of `docs` are ignored.
    """
    gram = gram or max(1, length // 2)
    texts = keyed(docs)
    seeds = over_batches(texts, lambda b: _seeds(b, length, gram), fields(texts, "doc_id text_key", "unit int, gram long, around long"))
    # Equal grams and windows are counted beside their rows; a count that is
    # joined back would shuffle all of them twice.
    same_gram, same_window = Window.partitionBy("gram"), Window.partitionBy("gram", "window")
    shared = seeds.select(
        "doc_id",
        "text_key",
        "unit",
        F.count(F.lit(1)).over(same_gram).alias("n"),
        (F.min("around").over(same_gram) != F.max("around").over(same_gram)).alias("singly"),
    ).where("n > 1")
    reach = length - gram
    whole = shared.where("not singly").select(
        "doc_id", "text_key", (F.col("unit") - reach).alias("low"), F.col("unit").alias("high")
    )
    windows = over_batches(
        repeats.with_found(texts, repeats.per_document(shared.where("singly"), "unit"), "inner"),
        lambda b: _extended(b, length, gram),
        fields(texts, "doc_id text_key", "unit int, gram long, window long"),
    )
    matched = windows.withColumn("n", F.count(F.lit(1)).over(same_window)).where("n > 1").select(
        "doc_id", "text_key", F.col("unit").alias("low"), F.col("unit").alias("high")
    )
    found = repeats.per_document(whole.unionByName(matched), "low", "high")
    return over_batches(
        repeats.with_found(texts, found, "left"),
        lambda b: _without(b, length),
        fields(texts, "doc_id", "n_words long, n_removed long, text string"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 35 words that occur
    elsewhere are gone, with a SHA-256 of the remaining text."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
