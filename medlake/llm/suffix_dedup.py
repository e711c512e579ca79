"""Removal of long byte strings that occur more than once, by suffix arrays.

A suffix array over a whole corpus can't be built in one place, and most of it
would tell nothing: only suffixes that share `length` bytes with another one
matter. So winnowed anchors (see `repeats`) first find where such suffixes can
start. The passages around anchors that several places share travel to the
anchor's partition, where a suffix array over them, ordered by the first
`length` bytes and then by position, gives each suffix its previous and next
equal one: the longest-previous-factor test for this length. An earlier equal
suffix marks a later copy; a later one marks the copy that comes first.

The places of an anchor that would fill a task are dealt out to several suffix
arrays, also those within one document. Each settles its own copies and reports
the first of every string; only these few are then compared across the arrays,
by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medlake.llm import arrays, repeats
from medlake.llm.documents import fields, keyed, over_batches, read
from medlake.session import work_dir

REPEAT_BYTES = 200
HOT_ANCHOR = 4096
#: Suffix arrays pack two ranks and a position into 64 bits.
_BITS = 21
_SLICE = 1 << 19
_RUN = 1 << 12


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = arrays.text_buffer(batch["text"])
    for a, b in arrays.slices(offsets, _SLICE):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _rows(batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    rows = pa.array(rows)
    return pa.record_batch({"doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows), **columns})


def _anchored(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for a, _, part, first in _sliced(batch):
        at, doc, grams, around = repeats.anchors(arrays.byte_values(part), first, length, gram)
        yield _rows(batch, doc + a, unit=at - first[doc], gram=grams.view(np.int64), around=around.view(np.int64))


def _passages(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The windows that belong to the anchors found in each document, as the
    bytes of runs of neighbouring windows with one smallest gram."""
    found = batch["found"]
    for a, b, part, first in _sliced(batch):
        grams, minima = repeats.window_minima(arrays.byte_values(part), first, length, gram)
        anchors = found.slice(a, b - a)
        doc = np.repeat(np.arange(b - a), np.asarray(anchors.value_lengths()))
        seed, shares = (np.asarray(anchors.flatten().field(c)) for c in ("unit", "shares"))
        seed = first[doc] + seed
        at = repeats.windows_of(grams, minima, seed, length, gram)
        if not len(at):
            continue
        doc, smallest = np.searchsorted(first, at, side="right") - 1, minima[at]
        new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(doc) != 0) | (smallest[1:] != smallest[:-1])])
        begins = np.flatnonzero(new)
        steps = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        begins = np.flatnonzero(steps % _RUN == 0)  # an endless repetition comes in pieces
        lasts = np.append(begins[1:], len(at)) - 1
        whole = part.tobytes()
        texts = [whole[i : j + length] for i, j in zip(at[begins], at[lasts], strict=True)]
        order = np.argsort(grams[seed])
        yield _rows(
            batch,
            doc[begins] + a,
            unit=at[begins] - first[doc[begins]],
            gram=smallest[begins].view(np.int64),
            shares=shares[order][np.searchsorted(grams[seed][order], smallest[begins])],
            passage=pa.array(texts, pa.binary()),
        )


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their next `length` bytes, ties by position,
    and the rank of each (equal for equal strings). By prefix doubling; the
    data must be shorter than 2**21 bytes and count as followed by zeros."""
    n, position = len(data), np.arange(len(data), dtype=np.uint64)
    width = min(5, length)
    padded = np.concatenate([data, np.zeros(width, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = (key << np.uint64(8)) | padded[i : i + n]
    while True:
        packed = np.sort((key << np.uint64(_BITS)) | position)
        order = (packed & np.uint64((1 << _BITS) - 1)).astype(np.int64)
        packed >>= np.uint64(_BITS)
        rank = np.zeros(n, np.uint64)
        np.cumsum(packed[1:] != packed[:-1], out=rank[1:])
        if width == length:
            return order, rank
        by_position = np.zeros(n + length, np.uint64)
        by_position[order] = rank
        step = min(width, length - width)
        key = (by_position[:n] << np.uint64(_BITS)) | by_position[step : step + n]
        width += step


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of several passages, whether the `length` bytes from there
    (within its passage) also start earlier, and whether they start later."""
    order, rank = suffix_order(data, length)
    fits = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data)) >= length
    kept = fits[order]
    order, rank = order[kept], rank[kept]
    same = rank[1:] == rank[:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def _matched(table: pa.Table, length: int, keep_first: bool, cut: bool) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated window starts in passages of complete groups, or of a
    part of one group that was cut. Of an anchor with several groups or parts,
    the first window of each kind comes by itself, with its hash, to be compared
    with the others."""
    # one array may hold several groups of an anchor, whose places must be in order
    order = [(c, "ascending") for c in ("gram", "doc_id", "text_key", "unit")]
    table = table.take(pc.sort_indices(table, order, null_placement="at_start"))
    data, offsets = arrays.text_buffer(table["passage"])
    earlier, later = repeated_starts(data, offsets[1:], length)
    row = np.repeat(np.arange(len(table)), np.diff(offsets))
    starts = np.arange(len(data)) <= offsets[1:][row] - length
    shared = (cut | (np.asarray(table["shares"]) > 1))[row]
    gone = earlier | (later & ~shared & (not keep_first))
    unit = np.asarray(table["unit"]) - offsets[:-1]
    doc_id, text_key, gram = (table[c].combine_chunks() for c in ("doc_id", "text_key", "gram"))

    def rows(low: np.ndarray, high: np.ndarray, window: pa.Array, again: np.ndarray) -> pa.RecordBatch:
        at = pa.array(row[low])
        places = [doc_id.take(at), text_key.take(at), low + unit[row[low]], high + unit[row[low]]]
        return pa.record_batch([*places, gram.take(at), window, again], _MATCHED)

    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    low = edge[::2]  # a passage's last bytes start no window, so no run joins two
    yield rows(low, edge[1::2] - 1, pa.nulls(len(low), pa.int64()), np.ones(len(low), bool))
    ones = np.flatnonzero(starts & shared & ~earlier)
    window = arrays.span_hash(arrays.running_bytes(data, 1), ones, ones + length, 1)
    yield rows(ones, ones, pa.array(window.view(np.int64)), later[ones])


_MATCHED = ["doc_id", "text_key", "low", "high", "gram", "window", "again"]


def _by_anchor(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool, limit: int = (1 << _BITS) - 1
) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over as many whole groups as fit into `limit` bytes, from
    rows sorted by anchor and share. A group above the limit is cut into parts."""
    waiting: list[pa.RecordBatch] = []
    in_parts = None

    def done(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
        nonlocal in_parts
        gram, share = np.asarray(table["gram"]), np.asarray(table["share"])
        ends = np.flatnonzero((gram[1:] != gram[:-1]) | (share[1:] != share[:-1])) + 1
        ends = np.append(ends, len(gram)) if last else ends
        size = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(table["passage"]), np.int64))])
        out, begin = [], 0
        while begin < len(gram):
            group = gram[begin], share[begin]
            fit = int(np.searchsorted(size, size[begin] + limit, side="right")) - 1
            whole = ends[(ends > begin) & (ends <= fit)]
            if len(whole):
                end = int(whole[0] if group == in_parts else whole[-1])
            elif fit < len(gram):
                end, in_parts = fit, group
            else:
                break
            out.extend(_matched(table.slice(begin, end - begin), length, keep_first, group == in_parts))
            begin = end
        return out, table.slice(begin)

    held = 0
    for batch in batches:
        waiting.append(batch)
        held += batch["passage"].nbytes
        if held > limit:
            out, rest = done(pa.Table.from_batches(waiting), False)
            yield from out
            waiting = rest.to_batches()
            held = rest["passage"].nbytes if len(rest) else 0
    if waiting:
        yield from done(pa.Table.from_batches(waiting), True)[0]


def _without(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    found = batch["found"]
    for a, b, part, first in _sliced(batch):
        ranges = found.slice(a, b - a)
        sizes = np.asarray(ranges.value_lengths().fill_null(0))
        low, high = (np.asarray(ranges.flatten().field(x)) for x in ("low", "high"))
        gone = repeats.covered(first, np.repeat(np.arange(b - a), sizes), low, high, length)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = first[:-1][np.diff(first) > 0]
        begins[inner] = gone[inner]
        kept, at = part[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[first]
        yield pa.record_batch(
            [
                batch["doc_id"].slice(a, b - a),
                np.diff(first),
                np.diff(first) - np.diff(at),
                np.diff(np.concatenate([[0], np.cumsum(begins)])[first]),
                pa.array([kept[i:j] for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(
    docs: DataFrame, length: int = REPEAT_BYTES, keep_first: bool = True, hot_anchor: int = HOT_ANCHOR
) -> DataFrame:
    """Drop every byte covered by a `length`-byte string found more than once.

    Texts count as UTF-8, a null text as empty; matches stay within a document,
    may overlap, and are judged on the texts as they came. With `keep_first`
    the first occurrence (by doc_id, then position) stays and later ones go;
    otherwise all go. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes, which may cut a character),
    one row per input row. Rows that repeat a doc_id are separate documents;
    wholly repeated rows count as copies, except that `keep_first` treats them
    as one. Other columns are ignored.
    """
    gram = max(1, length // 3)
    texts = keyed(docs)

    def schema(columns: str) -> StructType:
        return fields(texts, "doc_id text_key", columns)

    found = over_batches(texts, lambda b: _anchored(b, length, gram), schema("unit long, gram long, around long"))
    # written once, as two jobs below read them
    folder = work_dir(docs.sparkSession, "repeated-bytes")
    repeats.repeated_anchors(found).write.parquet(f"{folder}/anchors")
    shared = docs.sparkSession.read.parquet(f"{folder}/anchors")
    later = F.lit(True) if not keep_first else repeats.place("unit") != F.col("first")
    whole = shared.where(~F.col("singly") & later).select(
        "doc_id", "text_key", (F.col("unit") - (length - gram)).alias("low"), F.col("unit").alias("high")
    )

    single = shared.where("singly").withColumn("shares", F.ceil(F.col("n") / hot_anchor))
    passages = over_batches(
        repeats.with_found(texts, repeats.per_document(single, "unit", "shares"), "inner"),
        lambda b: _passages(b, length, gram),
        schema("unit long, gram long, shares long, passage binary"),
    ).withColumn("share", F.expr("pmod(xxhash64(doc_id, text_key, unit), shares)"))
    settled = (
        passages.repartition("gram", "share")
        .sortWithinPartitions("gram", "share", "doc_id", "text_key", "unit")
        .mapInArrow(
            lambda it: _by_anchor(it, length, keep_first),
            schema("low long, high long, gram long, window long, again boolean"),
        )
    )
    settled.write.parquet(f"{folder}/matches")
    matched = docs.sparkSession.read.parquet(f"{folder}/matches")
    ones = matched.where("window is not null").withColumn("unit", F.col("low"))
    kinds = ones.groupBy("gram", "window").agg(F.count(F.lit(1)).alias("n"), F.min(repeats.place("unit")).alias("first"))
    repeated = later if keep_first else F.col("again") | (F.col("n") > 1)
    across = ones.join(kinds, ["gram", "window"]).where(repeated)
    ranges = repeats.per_document(
        whole.unionByName(matched.where("window is null").select("doc_id", "text_key", "low", "high")).unionByName(
            across.select("doc_id", "text_key", "low", "high")
        ),
        "low",
        "high",
    )
    return over_batches(
        repeats.with_found(texts, ranges, "left"),
        lambda b: _without(b, length),
        fields(texts, "doc_id", "n_bytes long, n_removed long, n_spans long, kept binary"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once all strings of 200 bytes that occur
    elsewhere are gone, with a SHA-256 of the remaining bytes."""
    kept = remove_repeated_bytes(read(spark, data_dir, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
