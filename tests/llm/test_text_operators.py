"""Text operators against brute-force versions, on ordinary and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from medlake.llm import byte_bpe, line_dedup, near_dedup, substring_dedup, suffix_dedup, token_files
from tests.llm.rows import frame, odd_rows

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def same(got: list, want: list) -> None:
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def covered(items: list, length: int, count: Counter, first: set | None) -> list[bool]:
    gone = [False] * len(items)
    for i in range(len(items) - length + 1):
        window = items[i : i + length]
        window = window if isinstance(window, bytes) else tuple(window)
        if count[window] > 1 and (first is None or window in first):
            gone[i : i + length] = [True] * length
        if first is not None:
            first.add(window)
    return gone


def test_word_passages(spark):
    rows = odd_rows()
    words = [WORD.findall(t or "") for _, t in rows]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for (doc, _), w in zip(rows, words, strict=True):
        gone = covered(w, 35, count, None)
        want.append((doc, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    same(substring_dedup.remove_repeated_passages(frame(spark, rows)).collect(), want)


def test_word_passages_are_counted_in_one_shuffle(spark):
    """Anchors and windows far outnumber the texts; a join by gram would shuffle them twice."""
    found = substring_dedup.remove_repeated_passages(frame(spark, odd_rows()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "gram#" in line]


@pytest.mark.parametrize(("keep_first", "hot"), [(False, 4096), (False, 2), (True, 4096), (True, 2)])
def test_byte_strings(spark, keep_first, hot):
    rows = odd_rows()
    if keep_first:  # in document order, wholly repeated rows left out
        rows = sorted({r for r in rows if r[0] is not None and r != (0, "other text")})
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i : i + 60] for t in texts for i in range(len(t) - 59))
    seen, want = set() if keep_first else None, []
    for (doc, _), t in zip(rows, texts, strict=True):
        gone = covered(t, 60, count, seen)
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        want.append((doc, len(t), sum(gone), spans, bytes(x for x, g in zip(t, gone, strict=True) if not g)))
    got = suffix_dedup.remove_repeated_bytes(frame(spark, rows), 60, keep_first, hot).collect()
    same([(*r[:4], bytes(r[4])) for r in got], want)


@pytest.mark.parametrize("hot", [4096, 1 << 20])
def test_byte_strings_of_a_long_log(spark, hot):
    """One text repeats a passage more often than one suffix array can hold."""
    draw = random.Random(3)
    same_part = "".join(draw.choices("abcdefgh ", k=80))
    text = "".join(f"{same_part}{draw.getrandbits(48):012x}" for _ in range(32_000)).encode()
    count = Counter(text[i : i + 60] for i in range(len(text) - 59))
    gone = covered(text, 60, count, None)
    kept = bytes(x for x, g in zip(text, gone, strict=True) if not g)
    (row,) = suffix_dedup.remove_repeated_bytes(frame(spark, [(1, text.decode())]), 60, False, hot).collect()
    assert (row.n_removed, bytes(row.kept) == kept) == (sum(gone), True)


def test_frequent_lines(spark):
    rows = odd_rows()

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    count = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < 10]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert any(w[3] for w in want)
    cleaned = line_dedup.remove_frequent_lines(frame(spark, rows))
    assert cleaned.columns[:7] == frame(spark, []).columns
    same(cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect(), want)


@pytest.mark.parametrize("chunk", [512, 3])
def test_near_duplicates(spark, chunk):
    rows = odd_rows()
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (doc, _), s in zip(group, rows, sets, strict=True):
        if s and doc is not None:
            least[g].append(doc)
    want = []
    for g, (doc, _), s in zip(group, rows, sets, strict=True):
        leader = min(least[g]) if s else doc
        want.append((doc, len(s), leader, leader == doc))
    got = near_dedup.near_duplicate_groups(frame(spark, rows), chunk=chunk).drop("text_key")
    same(got.collect(), want)
    assert near_dedup.without_near_duplicates(frame(spark, rows[25:37])).count() < 12


def test_one_row_of_each_near_duplicate_group(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(2, a), (1, a), (1, a), (1, f"{a} more"), (None, b), (None, b), (None, f"{b} more"), (3, c), (4, ""), (5, None)]
    kept = near_dedup.without_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, []).columns
    same([(r.doc_id, (r.text or " ")[0]) for r in kept.collect()], [(1, "a"), (None, "b"), (3, "c"), (4, " "), (5, " ")])


def test_byte_bpe_equals_the_library(spark):
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe._encoding(ranks)
    texts = ["it's 'S 's't\n\n x  y\t 'll we'll''re ½２ é́ \U0001f600", " a  b  ", "'", "<|endoftext|>"]
    rows = [*odd_rows(), *((100 + i, t) for i, t in enumerate(texts))]
    got = byte_bpe.encode_texts(frame(spark, rows), ranks).collect()
    same([(r[0], list(r[1]), bytes(r[2])) for r in got], [(d, encoding.encode_ordinary(t or ""), (t or "").encode()) for d, t in rows])


@pytest.mark.parametrize("apart", [False, True])
def test_token_files_round_trip(spark, tmp_path, apart):
    tokenizer = token_files.read_tokenizer()
    model = token_files.Tokenizer.from_str(tokenizer)
    texts = ["it's 12'S a.'s 'tis x=\u0338y 3.14,foo_bar", "a<|endoftext|>b, c1"] if apart else []
    rows = sorted({r for r in odd_rows() if r[0] is not None and r != (0, "other text")})
    rows += [(100 + i, t) for i, t in enumerate(texts)]
    docs = frame(spark, rows)
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/tokens", tokenizer, length=64, apart=apart)
    ids = [[*model.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows]
    stored = []
    for path, total in manifest.orderBy("number").select("path", "n_tokens").collect():
        pairs = [token_files.read_sequence(path, i) for i in range(-(-total // 64))]
        stored += np.concatenate([i[m] for i, m in pairs]).tolist()
    assert stored == [x for i in ids for x in i]
    got = token_files.read_documents(manifest, docs).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(i) for i in ids]
    assert [r.start for r in got] == [sum(map(len, ids[:k])) for k in range(len(ids))]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert suffix_dedup.remove_repeated_bytes(none).isEmpty()
    assert line_dedup.remove_frequent_lines(none).isEmpty()
    assert near_dedup.near_duplicate_groups(none).isEmpty()
    assert byte_bpe.encode_texts(none, byte_bpe.read_ranks()).isEmpty()
