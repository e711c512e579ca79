"""Phrase counts and scores against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from medlake.llm import collocations


def pieces(text: str | None) -> list[list[str]]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n-\r]", lower)]


def brute_force(rows: list[tuple], longest: int, least: int, covered: int, best: int) -> list[tuple]:
    count, total = Counter(), Counter()
    for _, lang, text in rows:
        for w in pieces(text):
            total[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                count.update((lang or "und", *w[i : i + k]) for i in range(len(w) - k + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *w), a in often.items():
        holders = (b for (other, *x), b in often.items() if other == lang and len(x) > len(w) and any(x[i : i + len(w)] == w for i in range(len(x))))
        if any(100 * b >= covered * a for b in holders):
            continue
        cuts = [(count[lang, *w[:k]], count[lang, *w[k:]]) for k in range(1, len(w))]
        score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(w).encode(), left, right, total[lang]))
    out.sort()
    ranked = []
    for lang, score, a, phrase, left, right, n in out:
        rank = 1 + sum(r[0] == lang for r in ranked)
        ranked.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return [r for r in ranked if r[1] <= best]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(spark, longest):
    draw = random.Random(4)
    words = ["".join(draw.choices("abé", k=draw.randint(1, 3))) for _ in range(40)] + ["New", "York", "City"]
    rows = []
    for i in range(300):
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for w in draw.choices(words, k=60))
        rows.append((i, draw.choice(["en", "de", None]), text + "new York  city is, " * draw.randint(0, 2)))
    rows += [rows[0]] * 5 + [(900, "en", "la " * 500), (901, "en", None), (902, "fr", ""), (903, None, " .,\n")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = docs.selectExpr("*", "1 as n", "'x' as phrase", "2 as words")
    got = collocations.collocations(docs, longest, best=50).collect()
    want = brute_force(rows, longest, 10, 50, 50)
    assert len(want) > 60
    assert sorted(map(tuple, got)) == sorted(want)


def test_counts_beyond_64_bits(spark, monkeypatch):
    counts = [("en", 1, "a", 3 * 10**12), ("en", 1, "b", 2 * 10**12), ("en", 2, "a b", 10**12), ("en", 0, None, 10**13)]
    frame = spark.createDataFrame(counts, "lang string, words int, phrase string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: frame)
    (row,) = collocations.collocations(frame).collect()
    assert tuple(row) == ("en", 1, "a b", 10**12, 3 * 10**12, 2 * 10**12, 10**13, 10**6 // 6)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.collocations(docs).isEmpty()
