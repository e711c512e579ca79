"""Text quality by compression: good text packs better with a good dictionary.

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. Each document is compressed with both, piece by piece so
that a long text can't become its own dictionary. The normalised difference of
the two sizes, with the share of size that is left, is turned into a
probability by a logistic curve fitted on labelled texts that the dictionaries
haven't seen. Both classes count as equally common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.documents import read
from medlake.llm.labelled import held_out, sample

#: Labelled documents of each class that training reads.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 112_640
PIECE_BYTES = 4096
LEVEL = 3
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_dict_id=False))
        return out

    def features(self, texts: list[str | None]) -> np.ndarray:
        good, bad = self.compressors()
        sizes = np.ones((len(texts), 3))
        for row, text in enumerate(texts):
            data = (text or "").encode()
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            if pieces:
                sizes[row] = sum(len(good.compress(p)) for p in pieces), sum(len(bad.compress(p)) for p in pieces), len(data)
        with_good, with_bad, whole = sizes.T
        gain, left = with_bad - with_good, with_bad + with_good
        return np.stack([np.ones(len(sizes)), 10 * gain / whole, 5 * gain / left, left / whole / 2, np.log(whole) / 10], 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -40, 40)))


def _dictionary(texts: list[str]) -> bytes:
    size = PIECE_BYTES // 2
    pieces = [data[i : i + size] for data in map(str.encode, texts) for i in range(0, len(data), size)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to find common parts: the text itself serves
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, both classes weighted alike."""
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -40, 40)))
        slope = features.T @ (weight * (p - labels)) + 1e-3 * w
        w -= np.linalg.solve((features.T * (weight * p * (1 - p))) @ features + 1e-3 * np.eye(len(w)), slope)
    return w


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most `rows` documents of each quality label; None if a class has none."""
    texts, known = sample(docs, labels, "quality", rows)
    by_class = [[t for t, y in zip(texts, known, strict=True) if y == value] for value in (1, 0)]
    if not all(by_class):
        return None
    # every second text is for the dictionaries, the others are for the curve
    good, bad = (_dictionary(t[::2]) for t in by_class)
    curve_texts = [t[1::2] or t for t in by_class]
    plain = QualityModel(good, bad, ())
    labels_of = np.repeat([1, 0], [len(t) for t in curve_texts])
    weights = _curve(plain.features([*curve_texts[0], *curve_texts[1]]), labels_of)
    return QualityModel(good, bad, tuple(weights.tolist()))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that the whole text is good. A null text counts as empty;
    without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of `docs` whose text scores at least `keep_from`, columns unchanged."""
    return docs.where(quality_score(docs["text"], train_quality(docs, labels)) >= keep_from)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read(spark, data_dir, "documents")
    model = train_quality(docs, read(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
