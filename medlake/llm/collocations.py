"""Phrases whose words belong together, by prefix-free parsing.

Texts are cut into chunks at trigger words, which a hash of the word picks, so
equal passages are cut alike wherever they stand. The distinct chunks form a
dictionary with the number of times each occurs, and phrases are counted in
the dictionary only, weighted by that number. A chunk also holds the words after
its end that a phrase may reach into. Phrases that begin there belong to the
next chunk; the first trigger behind a chunk's own first word marks the border.

Phrases are counted by length, shortest first. One that occurs often enough
holds only shorter ones that do, too, so a bitmap of the frequent phrases, of a
fixed size, keeps most rare longer phrases out of the shuffle. It never drops a
frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import over_batches, read
from medlake.session import work_dir

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
BEST = 2000
#: One word in so many begins a chunk.
TRIGGER = 32
#: Places of the bitmap of frequent phrases (8 MiB).
BITMAP_BITS = 26
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAK
_IN_WORD[[0x20, 0x09]] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of the words, each text's first word, and whether
    each word begins a piece that no phrase reaches into."""
    starts, ends, first = arrays.word_spans(data, offsets, _IN_WORD)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts]
    fresh = np.ones(len(starts) + 1, bool)
    fresh[1:-1] = breaks[1:] != breaks[:-1]
    fresh[first] = True
    return starts, ends, arrays.span_hash(arrays.running_bytes(data), starts, ends), first, fresh


def _triggers(hashes: np.ndarray) -> np.ndarray:
    return arrays.mix(hashes) % np.uint64(TRIGGER) == 0


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of the bytes as text."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _first_of_each(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    begin = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[begin], np.add.reduceat(weights[order], begin) if len(begin) else weights[:0]


def _coded(lang: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Languages, and for each row the hash that stands for its language."""
    data, offsets = arrays.text_buffer(lang)
    return lang, arrays.span_hash(arrays.running_bytes(data), offsets[:-1], offsets[1:])


def _chunks(batch: pa.RecordBatch, reach: int) -> Iterator[pa.RecordBatch]:
    """Distinct chunks of a batch with how often each occurs. Words are parted
    by one blank, pieces by one newline."""
    lang, code = _coded(batch["lang"])
    texts, every = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(every):
        data = _LOWER[texts[every[a] : every[b]]]
        starts, ends, hashes, first, fresh = _words(data, every[a : b + 1] - every[a])
        n = len(starts)
        if not n:
            continue
        begin = _triggers(hashes)
        begin[first[first < n]] = True
        begin = np.flatnonzero(begin)
        doc = np.searchsorted(first, begin, side="right") - 1
        end = np.append(begin[1:], n)
        for _ in range(reach):  # further words until a piece ends
            end += ~fresh[end]
        # words as the chunks hold them, some of them twice
        sizes = end - begin
        at = np.cumsum(sizes) - sizes
        word = np.repeat(begin - at, sizes) + np.arange(sizes.sum())
        size = ends[word] - starts[word] + 1
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(starts[word] - total[:-1], size) + np.arange(total[-1])
        out = data[np.minimum(source, len(data) - 1)]
        out[total[1:] - 1] = np.where(fresh[word + 1], 0x0A, 0x20)
        low, high = total[at], total[at + sizes] - 1
        keys = arrays.mix(arrays.span_hash(arrays.running_bytes(out), low, high) + code[a + doc])
        one, count = _first_of_each(keys, np.ones(len(keys), np.int64))
        yield pa.record_batch(
            {"lang": lang.take(pa.array(a + doc[one])), "chunk": _strings(out, low[one], high[one]), "n": count}
        )


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _phrases(batch: pa.RecordBatch, length: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Phrases of `length` words in a batch of chunks, with their weighted count,
    unless `frequent` rules out one of their shorter parts."""
    lang, code = _coded(batch["lang"])
    texts, every = arrays.text_buffer(batch["chunk"])
    weight = batch["n"].to_numpy()
    for a, b in arrays.slices(every):
        data = texts[every[a] : every[b]]
        starts, ends, hashes, first, fresh = _words(data, every[a : b + 1] - every[a])
        n = len(starts)
        chunk = np.repeat(np.arange(b - a), np.diff(first))
        border = _triggers(hashes)
        border[first[first < n]] = False
        passed = np.concatenate([[0], np.cumsum(border)])
        own = passed[1:] == passed[first[chunk]]
        total = arrays.running(hashes)

        def keys(at: np.ndarray, size: int) -> np.ndarray:
            return arrays.mix(arrays.span_hash(total, at, at + size) + code[a + chunk[at]])

        at = np.flatnonzero(own)
        for ahead in range(1, length):
            at = at[at + ahead < n]
            at = at[~fresh[at + ahead]]
        if frequent is not None:
            for shift in (0, 1):
                slot = _slots(keys(at + shift, length - 1))
                at = at[(frequent[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
        one, count = _first_of_each(keys(at, length), weight[a + chunk[at]])
        at = at[one]
        yield pa.record_batch(
            {
                "lang": lang.take(pa.array(a + chunk[at])),
                "phrase": _strings(data, starts[at], ends[at + length - 1]),
                "n": count,
            }
        )


def _places(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each phrase's place in the bitmap."""
    _, code = _coded(batch["lang"])
    data, offsets = arrays.text_buffer(batch["phrase"])
    _, _, hashes, first, _ = _words(data, offsets)
    keys = arrays.mix(arrays.span_hash(arrays.running(hashes), first[:-1], first[1:]) + code)
    yield pa.record_batch({"slot": _slots(keys)})


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for every place that a phrase falls on; BITMAP_BITS bounds its size."""
    places = over_batches(phrases.select("lang", "phrase"), _places, "slot long")
    pages = places.selectExpr("slot div 32768 as page", "slot % 32768 as bit").groupBy("page")
    out = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    for row in pages.agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """lang, words (length), phrase and n of every phrase of up to `longest`
    words that occurs `least` times or more in its language; the row with words
    0 and no phrase holds the number of all words.

    A-Z count as lower case. Texts are cut into pieces at . , ; : ! ? and line
    ends, and pieces into words at blanks and tabs; a phrase lies within one
    piece, and all its occurrences count, overlapping ones too. A null lang is
    `und`; null and empty texts hold no words."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), docs["text"].alias("text"))
    chunks = over_batches(texts, lambda b: _chunks(b, longest - 1), "lang string, chunk string, n long")
    chunks.groupBy("lang", "chunk").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    dictionary, frequent = spark.read.parquet(f"{folder}/chunks"), None
    for words in range(1, longest + 1):

        def found(batch: pa.RecordBatch, words: int = words, frequent: np.ndarray | None = frequent) -> Iterator[pa.RecordBatch]:
            return _phrases(batch, words, frequent)

        counts = over_batches(dictionary, found, "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if words == 1:  # rare words count towards the total only
            known = F.when(F.col("n") >= least, F.col("phrase")).alias("phrase")
            counts = counts.groupBy("lang", known).agg(F.sum("n").alias("n"))
        else:
            counts = counts.where(F.col("n") >= least)
        counts.write.parquet(f"{folder}/counts/words={words}")
        if words < longest:
            frequent = _bitmap(spark.read.parquet(f"{folder}/counts/words={words}").where("phrase is not null"))
    counts = spark.read.parquet(f"{folder}/counts").select("lang", "words", "phrase", "n")
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return counts.where("phrase is not null").unionByName(
        total.selectExpr("lang", "0 as words", "cast(null as string) as phrase", "n")
    )


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    covered: int = COVERED_PERCENT,
    best: int = BEST,
) -> DataFrame:
    """The `best` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to `longest` words that occurs a >= `least` times is cut in two
    at each place; with the parts' counts l and r its score is
    floor(1000000 * a * a / (l * r)), of the lowest-scoring cut, the first one on
    ties. A phrase is left out if a longer one holds it and occurs at least
    `covered` percent as often. n is the number of all words in the language.
    Higher scores come first, then larger a, then phrases in byte order. Words
    and pieces are those of `count_phrases`."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "collocations")
    count_phrases(docs, longest, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = counts.where("words > 0").select("lang", "phrase", "n")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select(
        "*",
        F.explode(F.expr("sequence(1, words - 1)")).alias("cut"),
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) as left_part",
        "substring_index(phrase, ' ', cut - words) as right_part",
    )
    left, right = (known.toDF("lang", f"{side}_part", side[0]) for side in ("left", "right"))
    exact = "cast(1000000bd * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) as decimal(38, 0))"
    scored = (
        cuts.join(left, ["lang", "left_part"])
        .join(right, ["lang", "right_part"])
        .withColumn("score", F.expr(f"{exact} div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    )
    inside = (
        phrases.where("words > 2")
        .select("lang", "a", F.split("phrase", " ").alias("w"), F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
        .select("lang", "a", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    order = "partition by lang order by least.score desc, a desc, phrase"
    total = counts.where("words = 0").select("lang", "n")
    ranked = kept.withColumn("rank", F.expr(f"row_number() over ({order})")).where(F.col("rank") <= best)
    return ranked.join(total, "lang").selectExpr(
        "lang", "cast(rank as bigint) as rank", "phrase", "a", "least.l", "least.r", "n", "least.score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return collocations(read(spark, data_dir, "documents"))
