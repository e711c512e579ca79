"""Exact top-k inner products with an M-tree.

Every vector goes to its nearest pivot (a node of the first level) and from
there to a page of bounded size; vectors that many rows share just fill more
pages. A page stores its centre, its covering radius, its distance to the pivot
and, farthest first, the distances of its vectors to the centre. As q.x =
q.c + q.(x - c) <= q.c + |q| d(x, c), these distances bound the score of a page
and of its entries without looking at the vectors.

Pages are dealt out to groups, and blocks of queries visit every group. In a
group each query takes its pages best bound first and stops once no page can
beat its k-th score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.documents import read
from medlake.session import work_dir

NEIGHBOURS = 5
PIVOTS = 64
PAGE_ROWS = 512
GROUP_PAGES = 64
QUERY_BLOCK = 2048


def whole_vectors(frame: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """vec_id and vector: floor(scale * x) of each component. Rows without a
    vec_id or vector, or with a null or non-finite component, are left out."""
    value = F.transform(F.col(column), lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        frame.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & (F.size(column) > 0))
        .where(usable)
        .select("vec_id", F.transform(value, lambda x: F.floor(x * F.lit(scale)).cast("double")).alias("vector"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(points: np.ndarray) -> Callable:
    @F.pandas_udf("int")
    def nearest(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_list())
        return pd.Series(np.argmin((points**2).sum(1) - 2 * x @ points.T, axis=1).astype("int32"))

    return nearest


def _page(pivots: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Builds one page of the tree from its vectors."""

    def build(table: pa.Table) -> pa.Table:
        x, ids = _matrix(table["vector"]), table["vec_id"].to_numpy()
        centre = x.mean(0)
        reach = np.sqrt(((x - centre) ** 2).sum(1))
        order = np.argsort(-reach, kind="stable")
        pivot = pivots[table["node"][0].as_py()]
        return pa.table(
            {
                "size": [x.shape[1]],
                "page": [table["page"][0].as_py()],
                "centre": [centre],
                "to_pivot": [float(np.sqrt(((centre - pivot) ** 2).sum()))],
                "pivot": [pivot],
                "ids": [ids[order]],
                "reach": [reach[order]],
                "vectors": [x[order].reshape(-1)],
            }
        )

    return build


_PAGE = (
    "size long, page long, centre array<double>, to_pivot double, pivot array<double>, "
    "ids array<long>, reach array<double>, vectors array<double>"
)


def build_tree(vectors: DataFrame, folder: str, pivots: int = PIVOTS, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The tree's pages, written below `folder`. Pivots are a bounded sample of
    `pivots` vectors for each vector length; every row is indexed."""
    sized = vectors.withColumn("size", F.size("vector").cast("long"))
    lengths = [r["size"] for r in sized.select("size").distinct().orderBy("size").collect()]
    pages = None
    for size in lengths:
        same = sized.where(F.col("size") == size)
        chosen = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
        points = np.array([r["vector"] for r in chosen])
        placed = same.withColumn("node", _nearest(points)("vector"))
        counts = placed.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / page_rows).alias("pages"))
        # at most `pivots` counts
        paged = placed.join(F.broadcast(counts), "node").withColumn(
            "page", F.expr("xxhash64(node, pmod(xxhash64(vec_id, vector), pages))")
        )
        built = paged.groupBy("node", "page").applyInArrow(_page(points), _PAGE)
        pages = built if pages is None else pages.unionByName(built)
    if pages is None:
        return vectors.sparkSession.createDataFrame([], _PAGE)
    pages.write.parquet(f"{folder}/pages")
    return vectors.sparkSession.read.parquet(f"{folder}/pages")


def best_first(pages: list[dict], queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, vec_id and score of each query's k best entries of the
    pages (ties to the smaller vec_id), without those of its own vec_id."""
    norm = np.sqrt((queries**2).sum(1))
    bound = np.empty((len(queries), len(pages)))
    for i, page in enumerate(pages):
        # the page's distance to its pivot bounds its distance to the query
        apart = np.abs(np.sqrt(((queries - page["pivot"]) ** 2).sum(1)) - page["to_pivot"])
        centre = (norm**2 + (page["centre"] ** 2).sum() - apart**2) / 2
        bound[:, i] = centre + norm * page["reach"][0]
    slack = 1e-9 * (norm**2 + max((p["centre"] ** 2).sum() + p["reach"][0] ** 2 for p in pages)) + 1e-6
    order = np.argsort(-bound, axis=1)
    floor = np.full(len(queries), -np.inf)
    rows, ids, scores = (np.zeros(0, t) for t in (np.int64, np.int64, np.float64))
    for turn in range(len(pages)):
        page_of = order[:, turn]
        active = np.flatnonzero(bound[np.arange(len(queries)), page_of] + slack >= floor)
        if not len(active):
            break  # later pages have lower bounds still
        new = [(rows, ids, scores)]
        for at in np.unique(page_of[active]):
            page, who = pages[at], active[page_of[active] == at]
            towards = queries[who] @ page["centre"]
            # entries lie farthest first: behind this many none can reach the floor
            need = ((floor[who] - towards - slack[who]) / np.maximum(norm[who], 1e-300)).min()
            many = int(np.searchsorted(-page["reach"], -need, side="right")) if norm[who].all() else len(page["ids"])
            found = queries[who] @ page["vectors"][:many].T
            q, x = np.nonzero((found >= floor[who][:, None]) & (page["ids"][None, :many] != own[who][:, None]))
            new.append((who[q], page["ids"][x], found[q, x]))
        rows, ids, scores = (np.concatenate(c) for c in zip(*new, strict=True))
        best = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[best], ids[best], scores[best]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        floor[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, ids, scores = (c[rank < k] for c in (rows, ids, scores))
    return rows, ids, scores


def nearest_neighbours(
    pages: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, group_pages: int = GROUP_PAGES, block: int = QUERY_BLOCK
) -> DataFrame:
    """query_id, rank, vec_id and score of the k largest inner products of each
    query (vec_id, vector) with the tree's vectors of the same length.

    Ties go to the smaller vec_id. A query doesn't meet rows of its own vec_id;
    other repeated rows count one by one, repeated queries once. Scores are
    exact while they stay below 2**53."""
    asked = queries.distinct().withColumn("size", F.size("vector").cast("long"))
    n_pages, n_queries = pages.count(), asked.count()
    groups, blocks = -(-max(1, n_pages) // group_pages), -(-max(1, n_queries) // block)
    grouped = pages.withColumn("group", F.expr(f"pmod(xxhash64(page), {groups})")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    visiting = asked.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)")).withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    )

    def search(tree: pa.Table, asking: pa.Table) -> pa.Table:
        none = pa.table({c: pa.array([], t) for c, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()))})
        if not tree.num_rows or not asking.num_rows:
            return none
        found = [{c: np.asarray(v) if isinstance(v, list) else v for c, v in p.items()} for p in tree.to_pylist()]
        for page in found:
            page["vectors"] = page["vectors"].reshape(len(page["ids"]), -1)
        own = asking["vec_id"].to_numpy()
        rows, ids, scores = best_first(found, _matrix(asking["vector"]), own, k)
        return pa.table({"query_id": own[rows], "vec_id": ids, "score": scores.astype(np.int64)})

    keys = ["size", "group", "block"]
    local = grouped.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    # every group sends at most k rows for a query
    best = local.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best")
    )
    ranked = best.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"), "embedding")
    pages = build_tree(vectors, work_dir(spark, "metric-tree"))
    return nearest_neighbours(pages, vectors.where("vec_id % 50 = 0"))
