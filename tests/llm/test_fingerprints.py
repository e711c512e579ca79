"""Fingerprints against exact set similarity, on ordinary and odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from medlake.llm import fingerprints
from tests.llm.rows import frame, odd_rows

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_set_similarity(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[a : a + n]) for n in (6, 40, 400, 2000) for a in range(0, n, max(1, n // 20))]
    pairs = [(i, a, texts[i // 20 * 20]) for i, a in enumerate(texts)]
    rows = spark.createDataFrame(pairs, "id int, a string, b string").select(
        "*", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y")
    )
    errors = []
    for r in rows.withColumn("near", fingerprints.likeness("x", "y")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
        assert len(r.x) == 2 * fingerprints.BINS
    assert abs(np.mean(errors)) < 0.02
    assert np.abs(errors).max() < 0.2


def test_odd_texts(spark):
    docs = frame(spark, odd_rows()).withColumn("fingerprint", fingerprints.fingerprint("text"))
    by_text = {}
    for r in docs.collect():
        assert by_text.setdefault(" ".join(WORD.findall(r.text or "")), r.fingerprint) == r.fingerprint
    assert by_text[""].isspace()
    near = docs.select(fingerprints.likeness("fingerprint", "fingerprint")).distinct().collect()
    assert [r[0] for r in near] == [1.0]
    blank = docs.limit(1).withColumn("blank", fingerprints.fingerprint("null"))
    assert blank.select(fingerprints.likeness("fingerprint", "blank")).first()[0] == 0.0


def test_next_document_and_edits(spark, tmp_path):
    rows = [(7 * i * i, f"{'é' * i} text number {i} " * i) for i in range(60)] + [(5, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    rows.sort()
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert got[doc].n_chars == len(text)
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a")], "doc_id long, text string")
    assert [tuple(r) for r in fingerprints.with_next(docs, ["text"]).collect()] == [(3, "a", "a")]
    assert fingerprints.with_next(docs.limit(0), ["text"]).isEmpty()
