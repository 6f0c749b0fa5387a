"""Exact top-k vector search with a pivot table.

The distance of every vector to a few dozen pivots is computed once.  By the
triangle inequality, the largest difference between a query's and a
candidate's distances to the same pivot bounds their own distance from below,
and so their inner product from above.  Candidates are evaluated in the order
of that bound until the next bound falls under the k-th best score.

Queries and candidates are cut into blocks of bounded size, and each pair of
blocks is one group of work; the best k of every block are merged at the end.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.llm.common import saved, table

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
_LONG = np.iinfo(np.int64)


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _pivot_distances(pivots: list[list[int]]):
    def run(frames):
        for df in frames:
            width = max([len(p) for p in pivots] + [len(v) for v in df["vector"]], default=0)
            rows, fixed = _matrix(df["vector"], width), _matrix(pivots, width)
            far = np.stack([np.linalg.norm(rows - p, axis=1) for p in fixed], axis=1) if len(df) else np.zeros((0, len(fixed)))
            yield df.assign(norm=np.square(rows).sum(axis=1), distances=list(far))

    return run


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of ``rows`` for each query, by score and then by smaller id."""
    width = max([len(v) for v in queries["vector"]] + [len(v) for v in rows["vector"]], default=0)
    q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    if max(np.abs(q).max(initial=0), 1) * max(np.abs(x).max(initial=0), 1) * max(width, 1) >= 2.0**53:
        # Floating-point sums would round: use Python's integers.
        q, x = (np.array([[int(v) for v in row] for row in m], dtype=object).reshape(m.shape) for m in (q, x))
    ids, norms, table_ = rows["id"].to_numpy(), rows["norm"].to_numpy(), np.stack(rows["distances"])
    found = []
    for own, vector, norm, far in zip(queries["id"], q, queries["norm"], queries["distances"]):
        apart = np.abs(table_ - far).max(axis=1)
        bound = (norm + norms - apart * apart) / 2 + 1e-9 * (norm + norms) + 1e-6
        bound[ids == own] = -np.inf
        best, at, step = [], 0, 256
        left = np.flatnonzero(ids != own)
        while len(left):
            if len(left) > step:
                cut = np.argpartition(-bound[left], step - 1)
                now, left = left[cut[:step]], left[cut[step:]]
            else:
                now, left = left, left[:0]
            scores = x[now] @ vector
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores, ids[now])])[:k]
            if len(best) == k and len(left) and bound[left].max() < -best[-1][0]:
                break
            step *= 2
        found += [(own, i, max(_LONG.min, min(_LONG.max, -s))) for s, i in best]
    return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")


def exact_top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner product for each query row.

    Each component x counts as floor(scale * x).  Every row but those with the
    query's own id is a candidate; with fewer than ``k`` candidates, all are
    returned.  Equal scores rank by smaller id.  Null vectors and vectors with
    null or non-finite components take no part; a shorter vector counts as if
    it ended in zeros.  Scores beyond 64 bits are held at their ends.
    """
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    rows = vectors.where(value.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()] or [[]]
    schema = "id long, is_query boolean, vector array<long>, norm double, distances array<double>"
    rows = saved(rows.mapInPandas(_pivot_distances(chosen), schema), "pivot-table")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, row_blocks = -(-counts[1] // QUERY_BLOCK) or 1, -(-counts[0] // CANDIDATE_BLOCK) or 1

    def block(n: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.where("is_query").withColumn("a", block(query_blocks, 1)).withColumn("b", every(row_blocks))
    right = rows.withColumn("b", block(row_blocks, 2)).withColumn("a", every(query_blocks))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        return search_block(queries, candidates, k)

    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the embeddings table."""
    found = exact_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
