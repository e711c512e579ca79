"""Removal of lines that many documents share, with levelled sorted runs.

A run is a table of line keys with the number of documents that hold each,
sorted by key. Each batch of documents adds one small run; once a level holds
FANOUT runs they merge into one run of the next level, so a corpus that grows
by batches keeps a handful of runs and rewrites each count only a few times.
A batch is cleaned by joining its lines with the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import fields, over_batches, read, restored, same_document, whole_rows
from medlake.session import work_dir

MIN_DOCUMENTS = 10
FANOUT = 4
BATCHES = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class LineRuns:
    """Document counts of all line keys seen so far, as (level, path) runs.

    Runs are immutable Parquet folders below `folder`; keep `runs` to go on
    with them in another session. Merged runs stay on disk until the owner of
    the folder clears it."""

    spark: SparkSession
    folder: str
    runs: list[tuple[int, str]] = field(default_factory=list)
    written: int = 0

    def add(self, lines: DataFrame) -> None:
        """Count a batch's lines (key_a, key_b, new) as one more run."""
        self._write(0, lines.groupBy("key_a", "key_b").agg(F.sum(F.col("new").cast("long")).alias("documents")))
        level = 0
        while len(full := [path for at, path in self.runs if at == level]) >= FANOUT:
            self.runs = [run for run in self.runs if run[0] != level]
            level += 1
            self._write(level, self._merged(full))

    def counts(self) -> DataFrame:
        return self._merged([path for _, path in self.runs])

    def _merged(self, paths: list[str]) -> DataFrame:
        together = reduce(DataFrame.unionByName, (self.spark.read.parquet(p) for p in paths))
        return together.groupBy("key_a", "key_b").agg(F.sum("documents").alias("documents"))

    def _write(self, level: int, run: DataFrame) -> None:
        self.written += 1
        path = f"{self.folder}/run-{self.written:06d}-level-{level}"
        run.sortWithinPartitions("key_a", "key_b").write.parquet(path)
        self.runs.append((level, path))


def _lines(batch: pa.RecordBatch, batches: int) -> Iterator[pa.RecordBatch]:
    """Document, number and key of each line; `new` at a key's first line in its document."""
    data, offsets = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = arrays.line_spans(part, at)
        words, word_ends, _ = arrays.word_spans(part, at)
        # a line's key reaches from its first word to its last
        low, high = np.searchsorted(words, starts), np.searchsorted(word_ends, ends, side="right")
        filled = np.flatnonzero(low < high)
        starts, ends = words[low[filled]], word_ends[high[filled] - 1]
        part = _LOWER[part]
        keys = [arrays.span_hash(arrays.running_bytes(part, i), starts, ends, i) for i in (0, 1)]
        doc = np.searchsorted(first, filled, side="right") - 1
        new = np.zeros(len(filled), bool)
        new[np.unique(np.stack([doc.astype(np.uint64), *keys]), axis=1, return_index=True)[1]] = True
        rows = pa.array(doc + a)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_key": batch["text_key"].take(rows),
                "line": filled - first[doc],
                "key_a": keys[0].view(np.int64),
                "key_b": keys[1].view(np.int64),
                "new": new,
                "part": np.asarray(batch["text_key"].take(rows)) % batches,
            }
        )


def _without(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = arrays.line_spans(part, offsets[a : b + 1] - offsets[a])
        frequent = batch["found"].slice(a, b - a)
        sizes = np.asarray(frequent.value_lengths().fill_null(0))
        stays = np.ones(len(starts), bool)
        stays[np.repeat(first[:-1], sizes) + np.asarray(frequent.flatten())] = False
        kept = np.concatenate([[0], np.cumsum(stays)])[first]
        texts = arrays.joined(part, starts[stays], ends[stays], kept, 0x0A)
        yield pa.record_batch(
            {
                "rest": batch["rest"].slice(a, b - a),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_lines": np.diff(first),
                "n_dropped": np.diff(first) - np.diff(kept),
            }
        )


def remove_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, counts: bool = True) -> DataFrame:
    """Drop every line whose key is found in `min_documents` documents or more.

    Lines end at newlines; a key is the line without ASCII white space at both
    ends and with A-Z lower-cased. Blank lines have no key and always stay. The
    lines arrive at the runs in `batches` parts, and every part is cleaned with
    the counts of all. Returns the columns of `docs` with the kept lines as
    text and, with `counts`, n_lines (before) and n_dropped, which replace columns
    of those names. A null or empty text is one
    empty line; a repeated row counts as a further document.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "line-runs")
    texts = whole_rows(docs)
    schema = fields(texts, "doc_id text_key", "line long, key_a long, key_b long, new boolean, part int")
    found = over_batches(texts.drop("rest"), lambda b: _lines(b, batches), schema)
    found.write.partitionBy("part").parquet(f"{folder}/lines")
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for part in range(batches):
        runs.add(lines.where(F.col("part") == part))
    frequent = lines.join(runs.counts().where(F.col("documents") >= min_documents), ["key_a", "key_b"], "left_semi")
    found = frequent.groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("found"))
    joined = texts.join(found, same_document(texts, found), "left").select("rest", texts["text"], "found")
    cleaned = over_batches(joined, _without, fields(joined, "rest text", "n_lines long, n_dropped long"))
    return restored(docs, cleaned, *(("n_lines", "n_dropped") if counts else ()))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents hold, as line
    counts and a SHA-256 of the remaining text."""
    kept = remove_frequent_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
