"""Exact top-k search by inner product, reading sorted lists without random access.

Vectors become integers, and the rows meet in blocks: each block of queries with each block
of items. In a block every dimension is a sorted list. A query reads each list from the end
that suits its sign, all lists to the same depth; what it has not read is bounded by the
last value read and by the other end of the list. So each item has a lower and an upper
bound on its score. A query stops as soon as no more than a few items can still reach its
k-th best lower bound; their scores are then resolved exactly. The best of all blocks
together are the answer.

Bounds and depths of a whole block of queries are matrix products.

Odd input: a vector that is null or has a null or non-finite component takes no part;
shorter vectors count as ending in zeros. Repeated ids are rows of their own, and a query
never finds its own row. A row without an id is found but does not ask.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.llm.support import keep, table


def quantized(vector, scale: int = 256):
    """Each component times ``scale``, rounded down; null where a vector is not usable."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale))))


def search(queries: np.ndarray, items: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """Per query the items that may be among its k best, every tie included.

    ``own`` has the place of each query's own row among the items, or -1.
    """
    count = len(items)
    found: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
    lists = np.sort(items, axis=0)
    ranks = np.argsort(np.argsort(items, axis=0, kind="stable"), axis=0, kind="stable")
    active, depth = np.arange(len(queries)), max(count // 8, 1)
    while len(active):
        rising, falling = np.maximum(queries[active], 0), np.minimum(queries[active], 0)
        high, low = ranks >= count - depth, ranks < depth  # read from the top, from the bottom
        known = (items * high) @ rising.T + (items * low) @ falling.T
        at_high, at_low = lists[max(count - depth - 1, 0)], lists[min(depth, count - 1)]
        upper = known + ~high @ (rising * at_high).T + ~low @ (falling * at_low).T
        lower = known + ~high @ (rising * lists[0]).T + ~low @ (falling * lists[-1]).T
        itself = own[active]
        upper[itself[itself >= 0], np.flatnonzero(itself >= 0)] = -np.inf
        lower[itself[itself >= 0], np.flatnonzero(itself >= 0)] = -np.inf
        bar = np.partition(lower, max(count - k, 0), axis=0)[max(count - k, 0)]
        able = (upper >= bar) & (upper > -np.inf)
        over = (able.sum(axis=0) <= 4 * k) | (depth >= count)
        for place in np.flatnonzero(over):
            found[active[place]] = np.flatnonzero(able[:, place])
        active, depth = active[~over], min(depth * 2, count)
    return found


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = vectors.to_pylist() if len({len(v) for v in vectors}) > 1 else None
    if rows is None:
        flat = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        return np.pad(flat, ((0, 0), (0, width - flat.shape[1]))).astype(float)
    return np.array([row + [0] * (width - len(row)) for row in rows], float)


RESULT = "query_row long, query_id long, vec_id long, item_row long, score long"


def _search_block(k: int):
    def best(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        width = max(map(len, block["vector"]), default=0)
        matrix = _matrix(block["vector"], width)
        queries, items = np.flatnonzero(asks), np.flatnonzero(~asks)
        rows, ids = block["row"].to_numpy(), block["vec_id"].to_pylist()
        place = {row: i for i, row in enumerate(rows[items])}
        own = np.array([place.get(row, -1) for row in rows[queries]], np.int64)
        exact = np.abs(matrix).max(initial=0) ** 2 * max(width, 1) < 2**53
        out: list[tuple] = []
        if len(items):
            # Bounds need products that doubles hold exactly; larger ones are resolved in full.
            able = search(matrix[queries], matrix[items], own, k) if exact else [np.delete(np.arange(len(items)), o[o >= 0]) for o in own[:, None]]
            for query, some in zip(queries, able):
                chosen = items[some]
                scores = [int(sum(int(a) * int(b) for a, b in zip(matrix[i], matrix[query]))) for i in chosen] if not exact else (matrix[chosen] @ matrix[query]).astype(np.int64).tolist()
                ranked = sorted(zip(scores, chosen), key=lambda x: (-x[0], ids[x[1]] is None, ids[x[1]] or 0, rows[x[1]]))
                out += [(int(rows[query]), ids[query], ids[i], int(rows[i]), score) for score, i in ranked[:k]]
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pa.table([pa.array([row[i] for row in out], pa.int64()) for i in range(len(names))], names=names)

    return best


def top_k(vectors: DataFrame, asks, k: int = 5, query_block: int = 512, item_block: int = 4096) -> DataFrame:
    """The k best items for every row of ``vectors`` (vec_id, vector) for which ``asks`` holds."""
    numbered = vectors.select("vec_id", "vector", F.coalesce(asks, F.lit(False)).alias("asks")).where("vector is not null")
    numbered = keep(numbered.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = numbered.where("asks")
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    query_blocks, item_blocks = blocks(queries, query_block), blocks(numbered, item_block)
    dealt = lambda count: F.pmod(F.xxhash64("row"), F.lit(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asking = queries.withColumn("q", dealt(query_blocks)).withColumn("i", each(item_blocks))
    asked = numbered.withColumn("asks", F.lit(False)).withColumn("i", dealt(item_blocks)).withColumn("q", each(query_blocks))
    best = asking.unionByName(asked).groupBy("q", "i").applyInArrow(_search_block(k), RESULT)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "item_row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth embedding, by integer inner product."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
