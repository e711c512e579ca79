"""Hard negatives for training embeddings, by angular triangle filtering.

Every vector is stored with its length and its angles to a few reference
directions. As angles obey the triangle inequality, the angles of an anchor and
of another vector to the same direction enclose the angle between the two, and
with both lengths their inner product. Only vectors whose interval overlaps the
scores that an anchor looks for are multiplied out.

Vectors lie in groups of bounded size, near ones together. Anchors travel to the
groups, never the other way round; a group's own intervals tell which anchors
needn't come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.documents import over_batches, read
from medlake.session import work_dir

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these shares of its positive, in percent.
LOW_PERCENT, HIGH_PERCENT = 30, 90
DIRECTIONS = 8
GROUP_ROWS = 16_384
#: Anchors that meet a group at a time.
SLICE = 64
#: Groups whose intervals may be sent to every task; beyond that all are visited.
KNOWN_GROUPS = 20_000
#: More than the rounding error of a stored angle.
ANGLE_ERROR = 1e-6

_STORED = "vec_id long, class long, size int, vector array<double>, norm double, angles array<double>, node int"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    scale = norms[:, None] * np.sqrt((directions**2).sum(1))
    cosine = np.divide(vectors @ directions.T, scale, out=np.zeros_like(scale), where=scale > 0)
    return np.arccos(np.clip(cosine, -1, 1))


def store_vectors(vectors: DataFrame, folder: str) -> DataFrame:
    """Vectors (vec_id, class, vector) with lengths, angles and groups, written
    below `folder`. The directions are a few of the vectors, for each number of
    components."""
    sized = vectors.withColumn("size", F.size("vector"))
    order = F.struct(F.xxhash64("vector"), "vector")
    chosen = sized.select("size", "vector", order.alias("order")).distinct()
    rank = F.expr("row_number() over (partition by size order by order)")
    known = chosen.withColumn("rank", rank).where(F.col("rank") <= DIRECTIONS).orderBy("size", "rank").collect()
    directions: dict[int, list] = {}
    for row in known:
        directions.setdefault(row["size"], []).append(row["vector"])

    def stored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.asarray(batch["size"])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            x = _matrix(part["vector"])
            norms = np.sqrt((x**2).sum(1))
            angles = _angles(x, norms, np.array(directions[int(size)]))
            starts = np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32)
            columns = [*part.columns, pa.array(norms), pa.ListArray.from_arrays(starts, angles.reshape(-1))]
            yield pa.record_batch(
                [*columns, pa.array(angles.argmin(1).astype(np.int32))], [*part.schema.names, "norm", "angles", "node"]
            )

    rows = over_batches(sized.select("vec_id", "class", "size", "vector"), stored, _STORED)
    rows.write.parquet(f"{folder}/angles")
    rows = vectors.sparkSession.read.parquet(f"{folder}/angles")
    # DIRECTIONS counts for each number of components
    parts = rows.groupBy("size", "node").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("parts"))
    group = F.expr("xxhash64(size, node, pmod(xxhash64(vec_id, class, vector), parts))")
    rows.join(F.broadcast(parts), ["size", "node"]).withColumn("group", group).drop("parts").write.parquet(f"{folder}/groups")
    return vectors.sparkSession.read.parquet(f"{folder}/groups")


def score_bounds(
    norm: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: np.ndarray, longest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each anchor (norm, angles) with
    vectors whose angles lie from `low` to `high` and whose lengths from
    `shortest` to `longest`."""
    near = np.zeros((len(norm), len(low)))
    far = np.full((len(norm), len(low)), np.pi)
    for a, lo, hi in zip(angles.T, low.T, high.T, strict=True):
        np.maximum(near, np.maximum(lo - a[:, None], a[:, None] - hi), out=near)
        np.minimum(far, a[:, None] + hi, out=far)
    upper = norm[:, None] * np.cos(np.maximum(near - ANGLE_ERROR, 0))
    lower = norm[:, None] * np.cos(np.minimum(far + ANGLE_ERROR, np.pi))
    slack = 1e-9 * norm[:, None] * longest + 1e-6
    return (
        np.where(lower < 0, lower * longest, lower * shortest) - slack,
        np.where(upper < 0, upper * shortest, upper * longest) + slack,
    )


class _Group:
    """The vectors of one group, as far as they have arrived."""

    def __init__(self, parts: list[pa.RecordBatch]) -> None:
        self.ids, self.classes, self.norms = (
            np.concatenate([np.asarray(p[c]) for p in parts]) for c in ("vec_id", "class", "norm")
        )
        self.vectors, self.angles = (np.concatenate([_matrix(p[c]) for p in parts]) for c in ("vector", "angles"))


def _best(scores: np.ndarray, ids: np.ndarray, many: int) -> np.ndarray:
    """Positions of the `many` largest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(at) > many:
        at = np.flatnonzero(scores >= np.partition(scores, -many)[-many])
    return at[np.lexsort((ids[at], -scores[at]))][:many]


def _nearest_of_class(group: _Group, anchors: pa.RecordBatch, many: int) -> Iterator[tuple]:
    """Row of the anchor, place (always 0), vec_id and score of each anchor's
    best vectors of its own class."""
    x, norm, ids = _matrix(anchors["vector"]), np.asarray(anchors["norm"]), np.asarray(anchors["vec_id"])
    upper = score_bounds(norm, _matrix(anchors["angles"]), group.angles, group.angles, group.norms, group.norms)[1]
    fits = (group.classes == np.asarray(anchors["class"])[:, None]) & (group.ids != ids[:, None])
    for i in range(len(x)):
        rows = np.flatnonzero(fits[i])
        if len(rows) > many:  # what the most promising ones reach, the others must be able to
            first = rows[np.argpartition(upper[i, rows], -many)[-many:]]
            rows = rows[upper[i, rows] >= (group.vectors[first] @ x[i]).min()]
        scores = group.vectors[rows] @ x[i]
        for j in _best(scores, group.ids[rows], many):
            yield i, 0, group.ids[rows[j]], scores[j]


def _in_windows(group: _Group, anchors: pa.RecordBatch, many: int, low: int, high: int) -> Iterator[tuple]:
    """Row of the anchor, place of the positive, vec_id and score of the best
    vectors of other classes that score within the positive's window."""
    x, norm, ids = _matrix(anchors["vector"]), np.asarray(anchors["norm"]), np.asarray(anchors["vec_id"])
    least, most = score_bounds(norm, _matrix(anchors["angles"]), group.angles, group.angles, group.norms, group.norms)
    positives = anchors["positives"].to_pylist()
    fits = (group.classes != np.asarray(anchors["class"])[:, None]) & (group.ids != ids[:, None])
    fits &= 100 * most >= np.array([low * min(p) for p in positives])[:, None]
    fits &= 100 * least <= np.array([high * max(p) for p in positives])[:, None]
    rows = np.flatnonzero(fits.any(0))
    scores, fits = (group.vectors[rows] @ x.T).T, fits[:, rows]
    for i, own in enumerate(positives):
        for place, positive in enumerate(own):
            inside = np.flatnonzero(fits[i] & (100 * scores[i] >= low * positive) & (100 * scores[i] <= high * positive))
            for j in inside[_best(scores[i, inside], group.ids[rows[inside]], many)]:
                yield i, place, group.ids[rows[j]], scores[i, j]


def _meet(vectors: DataFrame, visits: DataFrame, find: Callable[[_Group, pa.RecordBatch], Iterator[tuple]]) -> DataFrame:
    """(key, place, found_id, score) that `find` gives for anchors in the groups
    they visit. A task holds one group at a time; anchors stream past it."""
    columns = ["group", "key", "vec_id", "class", "vector", "norm", "angles", "positives"]
    home = vectors.withColumns({"key": F.lit(None).cast("long"), "positives": F.lit(None).cast("array<long>")})
    both = home.select(*columns, F.lit(0).alias("visitor")).unionByName(visits.select(*columns, F.lit(1).alias("visitor")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, group = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = np.asarray(batch["group"]), np.asarray(batch["visitor"])
            cuts = np.flatnonzero((np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if runs[0][a] != number:
                    number, parts, group = runs[0][a], [], None
                if not runs[1][a]:
                    parts.append(batch.slice(a, b - a))
                    continue
                group = group or _Group(parts)
                parts = []
                for c in range(a, b, SLICE):
                    anchors = batch.slice(c, min(SLICE, b - c))
                    found = list(find(group, anchors))
                    if found:
                        rows, place, ids, scores = (np.array(f) for f in zip(*found, strict=True))
                        yield pa.record_batch(
                            {
                                "key": anchors["key"].take(pa.array(rows)),
                                "place": place.astype(np.int32),
                                "found_id": ids,
                                "score": scores.astype(np.int64),
                            }
                        )

    together = both.repartition("group").sortWithinPartitions("group", "visitor")
    return together.mapInArrow(work, "key long, place int, found_id long, score long")


def _ranked(found: DataFrame, many: int) -> DataFrame:
    rank = F.expr("row_number() over (partition by key, place order by score desc, found_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= many)


def _windowed_visits(groups: DataFrame, anchors: DataFrame, low: int, high: int) -> DataFrame:
    """Anchors with the groups that may hold scores within their windows."""
    ends = groups.select("group", "size", "norm", F.posexplode("angles").alias("at", "angle"))
    ends = ends.groupBy("group", "size", "at").agg(
        F.min("angle").alias("low"), F.max("angle").alias("high"), F.min("norm").alias("shortest"), F.max("norm").alias("longest")
    )
    known = ends.orderBy("size", "group", "at").collect()
    by_size: dict[int, dict[int, list]] = {}
    for r in known:
        by_size.setdefault(r["size"], {}).setdefault(r["group"], []).append((r["low"], r["high"], r["shortest"], r["longest"]))
    limits = {size: (np.array(list(g)), np.array(list(g.values()))) for size, g in by_size.items()}

    def overlapping(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.asarray(batch["size"])
        for size in np.unique(sizes):
            part, (ids, ends) = batch.filter(pa.array(sizes == size)), limits[int(size)]
            for a in range(0, part.num_rows, SLICE):
                some = part.slice(a, SLICE)
                least, most = score_bounds(
                    np.asarray(some["norm"]), _matrix(some["angles"]), *(ends[:, :, i] for i in (0, 1)), *(ends[:, 0, i] for i in (2, 3))
                )
                positives = some["positives"].to_pylist()
                meets = 100 * most >= np.array([low * min(p) for p in positives])[:, None]
                meets &= 100 * least <= np.array([high * max(p) for p in positives])[:, None]
                row, group = np.nonzero(meets)
                yield pa.record_batch({"key": some["key"].take(pa.array(row)), "group": ids[group]})

    visits = over_batches(anchors.select("key", "size", "norm", "angles", "positives"), overlapping, "key long, group long")
    return anchors.join(visits, "key")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW_PERCENT,
    high: int = HIGH_PERCENT,
) -> DataFrame:
    """For each anchor and each of its best `positives` vectors of its own class,
    the best `negatives` vectors of other classes that score at least `low` and
    at most `high` percent of the positive.

    `vectors` has vec_id, class and vector (whole numbers); `is_anchor` picks the
    anchors among them. Scores are inner products, higher ones first, ties to the
    smaller vec_id; they are exact below 2**46. Vectors of different lengths
    don't meet, nor does an anchor meet rows of its own vec_id. Other repeated
    rows count one by one, repeated anchors once. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score."""
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")
    stored = store_vectors(vectors, folder)
    key = F.xxhash64("vec_id", "class", "vector")
    anchors = stored.where(is_anchor).drop("group").withColumn("key", key).dropDuplicates(["key"])
    groups = stored.groupBy("size").agg(F.collect_set("group").alias("groups"))
    every = anchors.join(groups, "size").withColumn("group", F.explode("groups")).drop("groups")
    every = every.withColumn("positives", F.lit(None).cast("array<long>"))
    near = _ranked(_meet(stored, every, lambda g, a: _nearest_of_class(g, a, positives)), positives)
    near.write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    # at most `positives` rows for a key, in order of rank
    own = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("own"))
    asking = anchors.join(own, "key").withColumn("positives", F.col("own.score"))
    if stored.select("group").distinct().count() <= KNOWN_GROUPS:
        visits = _windowed_visits(stored, asking, low, high)
    else:
        visits = asking.join(groups, "size").withColumn("group", F.explode("groups"))
    found = _ranked(_meet(stored, visits, lambda g, a: _in_windows(g, a, negatives, low, high)), negatives)
    named = asking.select("key", F.col("vec_id").alias("anchor_id"), F.posexplode("own").alias("place", "positive"))
    return found.join(named, ["key", "place"]).select(
        "anchor_id",
        F.col("positive.found_id").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def labelled_vectors(frame: DataFrame, column: str, label: Column, scale: int = 256) -> DataFrame:
    """vec_id, class and vector: floor(scale * x) of each component. Rows without
    a vec_id, label or vector, or with a null or non-finite component, are left
    out."""
    value = F.transform(F.col(column), lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = frame.where(F.col("vec_id").isNotNull() & label.isNotNull() & (F.size(column) > 0))
    return named.where(usable).select(
        "vec_id",
        label.cast("long").alias("class"),
        F.transform(value, lambda x: F.floor(x * F.lit(scale)).cast("double")).alias("vector"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector carries the
    next label, so that classes overlap."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(read(spark, data_dir, "embeddings"), "embedding", label)
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
