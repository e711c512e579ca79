"""Toxic documents and the sentences that make them so.

Only documents carry labels, but one sentence can make a document toxic. So
each sentence gets a probability from its words, and the document is toxic
unless every sentence is harmless (noisy-or). Training pushes the documents'
labels through that rule down to the words, after which the sentence scores
show where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import fields, over_batches, read
from medlake.llm.labelled import held_out, sample

#: Labelled documents of each class that training reads.
SAMPLE_ROWS = 2000
#: Words kept as features, those that tell most about the label.
VOCABULARY = 4000
#: Log ratio of a word's share in both classes, times the root of its documents.
LEAST_EVIDENCE = 7
RIDGE = 0.02
STEPS = 300

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words (by hash, in order) and of every sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes and their sentences; ends of the sentences and the first one
    of each document with the total at the end."""
    starts, ends, _ = arrays.word_spans(part, offsets, _LETTER)
    words = arrays.span_hash(arrays.running_bytes(_LOWER[part]), starts, ends)
    stops = np.flatnonzero(_STOP[part]) + 1
    first = np.searchsorted(stops, offsets, side="right") + np.arange(len(offsets))
    finish = np.sort(np.concatenate([stops, offsets[1:]]))
    # a stop that ends a document leaves an empty sentence after it
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return words, np.searchsorted(stops, starts, side="right") + doc, finish, first


def _harmless(z: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(z))"""
    return -np.logaddexp(0, z)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Fit on at most `rows` documents of each toxicity label; None if a class has none."""
    texts, known = sample(docs, labels, "toxic", rows)
    label = np.array(known)
    if len(set(known)) < 2:
        return None
    data, offsets = arrays.text_buffer(pa.array(texts, pa.large_string()))
    words, sentence, _, first = _sentences(data, offsets)
    doc = np.searchsorted(first, sentence, side="right") - 1
    known_words, code = np.unique(words, return_inverse=True)
    pair = np.unique(code * len(texts) + doc)
    toxic = label[pair % len(texts)] == 1
    seen = np.stack([np.bincount(pair[toxic == t] // len(texts), minlength=len(known_words)) for t in (False, True)])
    share = (seen + 0.5) / (np.bincount(label, minlength=2)[:, None] + 1)
    tells = np.abs(np.log(share[1] / share[0])) * np.sqrt(seen.sum(0))
    tells[tells < LEAST_EVIDENCE] = 0
    chosen = np.sort(np.argsort(-tells, kind="stable")[: min(VOCABULARY, int((tells > 0).sum()))])
    place = np.full(len(known_words), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[code] >= 0
    feature, sentence = place[code[used]], sentence[used]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    # both labels weigh alike; the steps follow Adam
    importance = (0.5 / np.bincount(label, minlength=2))[label]
    w = np.zeros(len(chosen) + 1)
    w[-1] = -4.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, w[feature], minlength=first[-1]) + w[-1]
        quiet = np.bincount(owner, _harmless(z), minlength=len(texts))
        chance = np.clip(-np.expm1(quiet), 1e-9, 1)
        pull = np.where(label == 1, -np.exp(quiet) / chance, 1.0) * importance
        by_sentence = pull[owner] * -np.expm1(_harmless(z))
        slope = np.append(np.bincount(feature, by_sentence[sentence], minlength=len(chosen)), by_sentence.sum())
        slope += np.append(RIDGE / len(texts) * w[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(known_words[chosen], w[:-1], float(w[-1]))


def _scored(batch: pa.RecordBatch, model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(offsets):
        part = data[offsets[a] : offsets[b]]
        words, sentence, finish, first = _sentences(part, offsets[a : b + 1] - offsets[a])
        place = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
        hit = model.words[place] == words
        z = np.bincount(sentence[hit], model.weights[place[hit]], minlength=first[-1]) + model.bias
        quiet = np.add.reduceat(_harmless(z), first[:-1])
        worst = np.flatnonzero(z >= 0)
        begin = np.concatenate([[0], finish])[worst]
        doc = np.searchsorted(first, worst, side="right") - 1
        begin = np.maximum(begin, offsets[a:b][doc] - offsets[a])
        whole = part.tobytes()
        texts = [whole[i:j].decode().strip() for i, j in zip(begin, finish[worst], strict=True)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].slice(a, b - a),
                "score": -np.expm1(quiet),
                "offending": pa.ListArray.from_arrays(
                    np.searchsorted(doc, np.arange(b - a + 1)).astype(np.int32), pa.array(texts, pa.string())
                ),
            }
        )


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (the chance that the whole text is toxic) and offending (its
    sentences that are likelier toxic than not), one row per input row.

    Sentences end at . ! ? or a newline. A null text is empty, and an empty one
    has a single sentence without words. Without a model every score is 0.
    Other columns are ignored."""
    texts = docs.select("doc_id", "text")
    if model is None or not len(model.words):
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.expr("cast(array() as array<string>)").alias("offending"))
    return over_batches(
        texts, lambda b: _scored(b, model), fields(texts, "doc_id", "score double, offending array<string>")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the sentences behind it."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity_scores(docs, train_toxicity(docs, read(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
