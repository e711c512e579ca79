"""Fixed-size document fingerprints, compared without their texts.

One-permutation MinHash: every shingle of a text is hashed once, the top bits
of the hash deal it to a bin, and each bin keeps its smallest hash. A bin that
no shingle fell into borrows from a filled bin; which one depends on the pair of
bins alone, so similar texts borrow alike (optimal densification). Only the low
byte of each bin's hash is stored. Two unrelated bytes are equal once in 256,
and `likeness` takes that share out again.

A fingerprint is one SQL expression, so it runs wherever a column does.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.documents import read

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
_SHIFT = 64 - BIN_BITS
#: The bits below the bin number; all of them are set in an empty bin.
_BELOW = (1 << _SHIFT) - 1
#: Draws that look for a filled bin before all bins are ranked.
PROBES = 16
#: Slices of the id range that a task puts in order.
SLICES_PER_TASK = 4


def _let(name: str, value: str, use: str) -> str:
    """SQL for `use`, in which `name` stands for a value that is computed once."""
    return f"transform(array({value}), {name} -> {use})[0]"


def _shingles(text: str, words: int) -> str:
    """A hash for every run of `words` words; a shorter text is one run."""
    hashes = f"transform(filter(split(lower({text}), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != ''), w -> xxhash64(w))"
    run = ", ".join(f"h[i + {k}]" for k in range(words))
    return _let(
        "h",
        hashes,
        f"""case when size(h) >= {words} then transform(sequence(0, size(h) - {words}), i -> xxhash64({run}))
            when size(h) > 0 then array(xxhash64(h)) else cast(array() as array<bigint>) end""",
    )


def _bins(shingles: str) -> str:
    """The low byte of each bin's smallest hash, null in an empty bin."""
    # one largest hash for each bin makes sure that every bin is there
    largest = ", ".join(f"{(b << _SHIFT) | _BELOW}L" for b in range(-BINS // 2, BINS // 2))
    smallest = f"filter(a, (x, i) -> not (shiftright(x, {_SHIFT}) <=> shiftright(get(a, i - 1), {_SHIFT})))"
    least = _let("a", f"sort_array(concat({shingles}, array({largest})))", smallest)
    return f"transform({least}, x -> if((x & {_BELOW}L) = {_BELOW}L, null, x & 255L))"


def _densified(bins: str) -> str:
    """Each bin's byte; an empty bin borrows from the first filled bin in a
    random order of its own."""
    draw = random.Random(1)
    draws = (f"v[(i * {draw.randrange(1, BINS, 2)} + {draw.randrange(BINS)}) & {BINS - 1}]" for _ in range(PROBES))
    ranked = "array_min(transform(v, (y, j) -> (xxhash64(i, j) & -256L) | y)) & 255L"
    return _let("v", bins, f"transform(v, (x, i) -> coalesce(x, {', '.join(draws)}, {ranked}))")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text, given as SQL: BINS bytes as hex digits.

    Shingles are runs of `words` words without ASCII white space, in lower case;
    a shorter text is one shingle. Equal texts have equal fingerprints. A null
    text counts as empty; a text without words has a fingerprint of blanks,
    which is like no other."""
    eight = "aggregate(slice(d, 8 * k + 1, 8), 0L, (all, x) -> shiftleft(all, 8) | x)"
    digits = f"array_join(transform(sequence(0, {BINS // 8 - 1}), k -> lpad(hex({eight}), 16, '0')), '')"
    packed = _let("d", _densified(_bins("s")), digits)
    whole = f"if(size(s) > 0, {packed}, repeat(' ', {2 * BINS}))"
    return F.expr(_let("s", _shingles(f"coalesce({text}, '')", words), whole))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two
    fingerprint columns; 1 for equal ones, 0 where only one text has words."""
    # eight bins at a time as one 64-bit number
    x, y = (f"cast(conv(substring({c}, 16 * k + 1, 16), 16, -10) as bigint)" for c in (a, b))
    bits = f"{x} ^ {y}"
    for shift in (4, 2, 1):
        bits = _let("n", bits, f"n | shiftrightunsigned(n, {shift})")
    differing = f"bit_count({bits} & {0x0101010101010101}L)"
    total = f"aggregate(sequence(0, {BINS // 8 - 1}), 0, (all, k) -> all + {differing})"
    return F.expr(
        f"""case when {a} = {b} then 1D when startswith({a}, ' ') or startswith({b}, ' ') then 0D
            else greatest(0D, (1 - {total} / {BINS}D - 1 / 256D) / (1 - 1 / 256D)) end"""
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `next_<column>`: the column's value in the row with the next larger
    `doc_id`; the last row is followed by the first.

    `doc_id` is an integer, unique and never null. Rows move once, in slices of
    the id range; each slice also gets the first row of the slice after it. The
    slices' first ids, a few for each shuffle task, are broadcast."""
    slices = SLICES_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    part = F.expr(f"(doc_id - {low}) div {-(-(high - low + 1) // slices)}")
    firsts = docs.groupBy(part.alias("part")).agg(F.min("doc_id").alias("doc_id"))
    # one row for each slice; the first slice follows the last
    guests = firsts.selectExpr(
        "doc_id", "coalesce(lag(part) over (order by part), max(part) over ()) as before"
    )
    placed = docs.join(F.broadcast(guests), "doc_id", "left").select(
        *docs.columns, F.posexplode(F.array_compact(F.array(part, "before"))).alias("guest", "part")
    )
    after = {f"next_{c}": F.expr(f"lead({c}) over (partition by part order by guest, doc_id)") for c in columns}
    return placed.withColumns(after).where("guest = 0").drop("guest", "part")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version of it, whose last
    quarter comes from the start of the next document; with the likeness of the
    document to its edited version and to the next document."""
    docs = read(spark, data_dir, "documents").selectExpr("doc_id", "coalesce(text, '') as text")
    both = with_next(docs.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"])
    edited = both.selectExpr(
        "doc_id",
        "cast(length(text) as bigint) as n_chars",
        "fingerprint",
        "next_fingerprint",
        "substring(text, 1, length(text) - length(text) div 4) || substring(next_text, 1, length(text) div 4) as edited",
    )
    return edited.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
