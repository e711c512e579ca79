"""Groups of near-duplicate documents, by min-max hashing and full-set checks.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so half the hash evaluations fill a signature. Documents whose
signatures agree in one band are candidates.

Equal shingle sets are one class from the start. Candidate classes form
clusters, and inside a cluster real links are confirmed on whole sets; two
classes that are already connected need no test. Clusters of more than CHUNK
classes are split over tasks: first some members of the cluster visit every
chunk, which connects the bulk, then all classes outside the largest group
visit every chunk, so every pair of classes ends up connected or tested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import arrays
from medlake.llm.documents import fields, keyed, over_batches, read
from medlake.llm.shingles import shingle_sets
from medlake.operators.graph import bipartite_components
from medlake.session import work_dir

SIMILARITY_PERCENT = 85
#: 96 signature values in 19 bands of 5 miss a pair at 85 % similarity once in 70,000.
PERMUTATIONS = 48
BAND = 5
CHUNK = 512
VISITORS = 64


def _factors(permutations: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signed(batch: pa.RecordBatch, permutations: int, band: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit hash of the set, and one hash for each band."""
    factors, bands = _factors(permutations), 2 * permutations // band
    for a, b, hashes, first in shingle_sets(batch["text"]):
        filled = np.flatnonzero(np.diff(first))
        begins = first[filled]
        values = arrays.mix(hashes)
        whole = np.zeros((b - a, 2), np.uint64)
        signature = np.zeros((b - a, 2 * permutations), np.uint64)
        if len(filled):
            whole[filled, 0] = np.add.reduceat(values, begins)
            whole[filled, 1] = np.add.reduceat(arrays.mix(values + np.uint64(1)), begins)
            for i, factor in enumerate(factors):
                permuted = values * factor
                signature[filled, 2 * i] = np.minimum.reduceat(permuted, begins)
                signature[filled, 2 * i + 1] = np.maximum.reduceat(permuted, begins)
        bucket = np.zeros((b - a, bands), np.uint64)
        for i in range(band):
            bucket = arrays.mix(bucket + signature[:, i : bands * band : band] + np.arange(bands, dtype=np.uint64))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].slice(a, b - a),
                "text_key": batch["text_key"].slice(a, b - a),
                "n_shingles": np.diff(first),
                "node": pa.array([x.tobytes() for x in whole], pa.binary()),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, (b - a + 1) * bands, bands, dtype=np.int32), bucket.reshape(-1).view(np.int64)
                ),
            }
        )


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b, hashes, first in shingle_sets(batch["text"]):
        yield pa.record_batch(
            {
                "node": batch["node"].slice(a, b - a),
                "cluster": batch["cluster"].slice(a, b - a),
                "shingles": pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64)),
            }
        )


def linked(sets: pa.ListArray, percent: int) -> np.ndarray:
    """For each set the number of the first set in its connected group, where
    sets link at a Jaccard similarity of at least `percent`."""
    first = np.asarray(sets.offsets, np.int64) - sets.offsets[0].as_py()
    sizes = np.diff(first)
    codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)[1]
    inside = np.zeros(len(codes) + 1, bool)
    label = np.arange(len(sets))
    for i in range(len(sets)):
        # only sets not yet connected with this one, and of a size that can link
        others = np.flatnonzero(
            (label != label[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        )
        if not len(others):
            continue
        inside[codes[first[i] : first[i + 1]]] = True
        spans = np.repeat(first[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others])
        common = np.add.reduceat(
            inside[codes[spans + np.arange(len(spans))]].astype(np.int64), np.cumsum(sizes[others]) - sizes[others]
        )
        inside[codes[first[i] : first[i + 1]]] = False
        hit = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
        joined = np.unique(np.append(label[hit], label[i]))
        label[np.isin(label, joined)] = joined[0]
    return label


def _link_groups(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(node, link): nodes of one group that are connected share a link."""

    def work(group: pa.Table) -> pa.Table:
        label = linked(group["shingles"].combine_chunks(), percent)
        node = group["node"].combine_chunks()
        return pa.table({"node": node, "link": node.take(pa.array(label))})

    found = sets.groupBy(*keys).applyInArrow(work, "node binary, link binary")
    return found.distinct()


def _connected(sets: DataFrame, percent: int, chunk: int, folder: str) -> DataFrame:
    """(node, component) of all candidate sets (node, cluster, shingles)."""
    spark = sets.sparkSession
    sizes = sets.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    placed = sets.join(sizes, "cluster").withColumn("chunk", F.expr("pmod(hash(node), chunks)"))
    placed.write.parquet(f"{folder}/chunks")
    placed = spark.read.parquet(f"{folder}/chunks")
    _link_groups(placed, ["cluster", "chunk"], percent).write.parquet(f"{folder}/links/round=0")
    large = placed.where("chunks > 1")
    if large.isEmpty():
        return spark.read.parquet(f"{folder}/links").select("node", F.col("link").alias("component"))

    def meet(visitors: DataFrame, number: int) -> None:
        """Bring visitors, in blocks of a chunk's size, to every chunk of their cluster."""
        counted = visitors.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("blocks"))
        travel = visitors.join(counted, "cluster").select(
            "node", "cluster", "shingles", F.expr("pmod(xxhash64(node), blocks)").alias("block"),
            F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"),
        )
        home = large.join(counted, "cluster").select(
            "node", "cluster", "shingles", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), "chunk"
        )
        both = home.unionByName(travel)
        _link_groups(both, ["cluster", "chunk", "block"], percent).write.parquet(f"{folder}/links/round={number}")

    def components() -> DataFrame:
        return bipartite_components(spark.read.parquet(f"{folder}/links"), "node", "link")

    meet(large.where(F.expr(f"pmod(xxhash64(node, 1), chunks * {chunk}) < {VISITORS}")), 1)
    groups = large.select("node", "cluster").join(components(), "node")
    most = groups.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", "count").alias("component")
    )
    outside = groups.join(most, ["cluster", "component"], "left_anti").select("node")
    meet(large.join(outside, "node", "left_semi"), 2)
    return components()


def _grouped(docs: DataFrame, percent: int, permutations: int, band: int, chunk: int) -> DataFrame:
    """doc_id, text_key, n_shingles, group (null for a text without words) and
    component_id of each row, as `near_duplicate_groups` describes them."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    texts = keyed(docs)
    schema = fields(texts, "doc_id text_key", "n_shingles long, node binary, buckets array<long>")
    over_batches(texts, lambda b: _signed(b, permutations, band), schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = (
        signed.where("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("one"),  # its text stands for the class
            F.min("doc_id").alias("smallest"),
            F.first("buckets").alias("buckets"),
        )
    )
    bucketed = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = bucketed.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    clusters = bipartite_components(bucketed.join(shared.select("bucket"), "bucket"), "node", "bucket")
    chosen = clusters.join(classes, "node").select(
        "node", F.col("component").alias("cluster"), "one.doc_id", "one.text_key"
    )
    found = texts.join(
        chosen, chosen["doc_id"].eqNullSafe(texts["doc_id"]) & (chosen["text_key"] == texts["text_key"])
    ).select("node", "cluster", "text")
    over_batches(found, _sets, "node binary, cluster binary, shingles array<long>").write.parquet(f"{folder}/sets")
    components = _connected(spark.read.parquet(f"{folder}/sets"), percent, chunk, folder)
    group = F.coalesce("component", "node")
    named = classes.join(components.distinct(), "node", "left").select("node", group.alias("group"), "smallest")
    smallest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    by_node = named.join(smallest, "group").select("node", "group", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.join(by_node, "node", "left")
        .withColumn("component_id", own)
        .select("doc_id", "text_key", "n_shingles", "group", "component_id")
    )


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    permutations: int = PERMUTATIONS,
    band: int = BAND,
    chunk: int = CHUNK,
) -> DataFrame:
    """Connect documents whose sets of 5-word shingles have a Jaccard similarity
    of at least `percent`, directly or through others.

    Words are runs without ASCII white space, A-Z in lower case; a text of
    fewer than five words is one shingle. Returns doc_id, text_key (a hash of
    the text), n_shingles, component_id (the smallest doc_id of the group) and
    kept (whether that is the row's own), one row per input row. A text without
    words is in no group, and is its own component. Rows that repeat a doc_id
    with equal texts all count as kept if their doc_id leads the group. Other
    columns are ignored.
    """
    kept = F.expr("doc_id <=> component_id").alias("kept")
    return _grouped(docs, percent, permutations, band, chunk).drop("group").select("*", kept)


def without_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, permutations: int = PERMUTATIONS
) -> DataFrame:
    """One row of each near-duplicate group, columns unchanged: the one with the
    smallest doc_id, then text_key, and any one of rows that agree in both.
    Texts without words are in no group and all stay."""
    folder = work_dir(docs.sparkSession, "near-duplicate-leaders")
    rows = (
        _grouped(docs, percent, permutations, BAND, CHUNK)
        .groupBy("group", "doc_id", "text_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "n")).alias("first")
    leaders = rows.where("group is not null").groupBy("group").agg(first)
    leaders = leaders.select("first.doc_id", "first.text_key", F.expr("first.n > 1").alias("repeated"))
    wordless = rows.where("group is null").select("doc_id", "text_key", F.lit(False).alias("repeated"))
    leaders.unionByName(wordless).write.parquet(f"{folder}/leaders")
    leaders = docs.sparkSession.read.parquet(f"{folder}/leaders")
    text_key = F.hash(F.coalesce(docs["text"], F.lit("")))

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (text_key == chosen["text_key"])
        return docs.join(chosen, same, "left_semi")

    single, repeated = rows_of(leaders.where("not repeated")), leaders.where("repeated")
    if repeated.isEmpty():
        return single
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    copies = rows_of(repeated).select(docs["doc_id"], text_key.alias("text_key"), row)
    return single.union(copies.dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(read(spark, data_dir, "documents")).drop("text_key")
