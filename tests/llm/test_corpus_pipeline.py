"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import frame


def test_near_copies_from_80_percent_on_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles, of which the others have 82 and 78
    docs = frame(spark, [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[22:]))])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_shared_lines_go_and_other_columns_stay(spark):
    docs = frame(spark, [(i, f"own text {i}\nAll rights reserved") for i in range(10)]).selectExpr("*", "'mine' as n_lines")
    cleaned = corpus_pipeline.drop_frequent_lines(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_lines) for r in cleaned.collect()} == {(i, f"own text {i}", "mine") for i in range(10)}
