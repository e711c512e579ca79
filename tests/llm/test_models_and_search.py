"""Classifiers by held-out accuracy; vector search and leaks by brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from medlake.llm import decontamination, quality, toxicity, vector_search
from tests.llm.rows import frame, odd_rows


def labelled(spark, make, name: str):
    rows = [(i, make(i % 3 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], f"doc_id long, {name} int")
    return frame(spark, rows), labels


def test_quality(spark):
    draw = random.Random(1)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("aeinorst", k=4)) for _ in range(60)]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    docs, labels = labelled(spark, text, "quality")
    model = quality.train_quality(docs, labels)
    assert (model.score([text(True) for _ in range(50)]) > 0.5).mean() > 0.95
    assert (model.score([text(False) for _ in range(50)]) < 0.3).mean() > 0.95
    assert 0 <= model.score([None])[0] <= 1
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert 100 < kept.count() < 170
    assert quality.train_quality(docs, labels.limit(0)) is None
    assert quality.keep_good(docs, labels.limit(0)).count() == 400


def test_toxicity_finds_the_sentence(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("aeinorst", k=4)) for _ in range(200)]

    def text(toxic: bool) -> str:
        sentences = [" ".join(draw.choices(words, k=8)) for _ in range(6)]
        if toxic:
            sentences[3] += " zounds"  # stands for an insult
        return ". ".join(sentences)

    docs, labels = labelled(spark, text, "toxic")
    model = toxicity.train_toxicity(docs, labels)
    fresh = [(i, text(i % 2 == 0)) for i in range(100)] + [(100, None), (None, ""), (101, "Zounds!")]
    got = {r.doc_id: r for r in toxicity.toxicity_scores(frame(spark, fresh), model).collect()}
    assert len(got) == 103
    assert np.mean([(got[i].score >= 0.5) == (i % 2 == 0) for i in range(100)]) > 0.95
    assert all("zounds" in s for i in range(0, 100, 2) for s in got[i].offending)
    assert got[101].score >= 0.5 > got[100].score
    assert toxicity.toxicity_scores(docs, None).where("score = 0").count() == 400


def test_vector_search(spark, tmp_path):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(90)]  # many equal vectors
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, rows[0][1]), (903, [0.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table, "embedding")
    pages = vector_search.build_tree(vectors, str(tmp_path), pivots=4, page_rows=16)
    queries = vectors.where("vec_id % 25 = 0 or vec_id = 903")
    got = vector_search.nearest_neighbours(pages, queries, group_pages=3, block=5).collect()
    ids, x = np.array([i for i, _ in rows] + [903]), np.floor(256 * np.array([v for _, v in rows] + [[0.0] * 8]))
    want = []
    for at in np.flatnonzero((ids % 25 == 0) | (ids == 903)):
        score = x @ x[at]
        best = [i for i in np.lexsort((ids, -score)) if i != at][:5]
        want += [(ids[at], rank + 1, ids[i], score[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_leaks(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinorst", k=5)) for _ in range(500)]
    items = [draw.choices(words, k=draw.randint(15, 50)) for _ in range(30)]
    rows, leaking = [*odd_rows()], set()
    for i in range(200, 500):
        item = list(items[i % 30])
        if i % 2:
            for _ in range(len(item) // 6):
                item[draw.randrange(len(item))] = "edited"
        rows.append((i, " ".join([*draw.choices(words, k=40), *item, *draw.choices(words, k=40)]).upper()))
        leaking.add((i, i % 30))
    benchmark = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "a")], "item_id long, text string"
    )
    docs = frame(spark, rows)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got <= leaking
    assert len(got) >= 0.98 * len(leaking)
    assert decontamination.without_leaks(docs, benchmark).count() == len(rows) - len({d for d, _ in got})
    assert decontamination.find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_leaks_of_short_items_with_a_fifth_of_edited_words(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("aeinorst", k=6)) for _ in range(2000)]
    items = [draw.sample(words, 6 if i % 2 else 10) for i in range(100)]
    rows = []
    for i, item in enumerate(items):
        edited = [f"{w}x" if at in ((3,) if len(item) == 6 else (3, 6)) else w for at, w in enumerate(item)]
        rows.append((i, " ".join([*draw.choices(words, k=20), *edited, *draw.choices(words, k=20)])))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert got <= {(i, i) for i in range(100)}
    assert len(got) >= 98


def test_leaks_of_items_under_five_words(spark):
    items = [(1, "zeta eta theta iota"), (2, "kappa lambda mu"), (3, "one two"), (4, "One  two"), (None, "kappa lambda mu")]
    rows = [
        (1, "we saw Zeta eta theta IOTA there"),
        (2, "zeta eta theta and iota"),
        (3, "kappa lambda mu"),
        (4, "one two"),
        (5, "one two three"),
        (6, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert got == {(1, 1, 2), (3, 2, 0), (3, None, 0), (4, 3, 0), (4, 4, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(frame(spark, rows), benchmark).collect()} == {2, 5, 6}


def test_triples_shared_by_many_items_are_looked_up_only_where_needed():
    draw = random.Random(8)
    words = ["".join(draw.choices("aeinorst", k=6)) for _ in range(5000)]
    phrase = draw.sample(words, 6)
    texts = [draw.sample(words, 12) + phrase + draw.sample(words, 12) for _ in range(400)]
    items = decontamination.Items.of([" ".join(t) for t in texts])
    assert np.unique(items.grams, return_counts=True)[1].max() < 10
    edited = [[w if at % 5 else "edited" for at, w in enumerate(t)] for t in texts]
    found = set()
    for row, item, *_ in decontamination.leaks(pa.array([" ".join(t) for t in edited]), items):
        found |= set(zip(row.tolist(), item.tolist(), strict=True))
    assert found <= {(i, i) for i in range(400)}
    assert len(found) >= 0.98 * 400
    same = decontamination.Items.of([" ".join(phrase)] * 50)  # nothing rarer to look for
    assert len(same.grams) == 50 * 4
