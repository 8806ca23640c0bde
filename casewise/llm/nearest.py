"""Exact search for the vectors with the highest inner products.

A Voronoi join: pivots part the space into cells, and each cell keeps a short
summary (how many vectors, how far they lie from the pivot). From the summaries
alone follows, for each group of queries, a score that its k best vectors reach
at least, and for each cell a score that none of its vectors exceeds. Only cells
that may matter go to a group, in slices of bounded size, where one matrix
product per slice finds the best; the slices' best are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.session import stored

PIVOTS = 64
SLICE = 16_384  # vectors compared in one task
_EXACT = 2.0**53


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of integers; in floating point only where that is exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, data.shape[1])
    if largest < _EXACT:
        return (queries @ data.T).astype(np.int64)
    return queries.astype(np.int64) @ data.astype(np.int64).T


def _search(vectors: DataFrame, size: int, k: int, every: int) -> DataFrame:
    """Best matches among vectors (id, vector) of one dimension."""
    pivots = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).toArrow()
    pivots = _matrix(pivots.column(0), size)

    def assign(batches):
        for batch in batches:
            data = _matrix(batch.column(1), size)
            far = np.sqrt(np.maximum((data**2).sum(1)[:, None] - 2 * data @ pivots.T + (pivots**2).sum(1), 0))
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(cell)), cell])],
                ["id", "vector", "cell", "far"])

    placed = stored(vectors.mapInArrow(assign, "id long, vector array<double>, cell int, far double"), "vector-cells")
    asked = F.col("id") % every == 0
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.count_if(asked).alias("asked"),
                                       F.max(F.when(asked, F.col("far"))).alias("asked_far")).collect()  # one row a pivot
    number = np.array([r.cell for r in cells], np.int64)
    count, far = np.array([r.n for r in cells]), np.array([r.far for r in cells]) * (1 + 1e-9) + 1e-6
    centre = pivots[number]
    length = np.sqrt((centre**2).sum(axis=1))
    pairs, slices = [], {}
    for g, row in enumerate(cells):
        if row.asked:
            reach = row.asked_far * (1 + 1e-9) + 1e-6
            middle = centre @ centre[g]
            slack = length[g] * far + reach * length + reach * far
            order = np.argsort(slack - middle)
            enough = np.searchsorted(np.cumsum(count[order]), k + 1)  # one may be the query itself
            least = (middle - slack)[order[min(enough, len(order) - 1)]] if enough < len(order) else -np.inf
            need = np.flatnonzero(middle + slack >= least)
            slices[row.cell] = int(-(-count[need].sum() // SLICE))
            pairs += [(row.cell, int(number[j]), slices[row.cell]) for j in need]
    spark = vectors.sparkSession
    if not pairs:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    plan = F.broadcast(spark.createDataFrame(pairs, "group int, cell int, slices int"))  # at most PIVOTS squared
    data = placed.select("id", "vector", "cell").join(plan, "cell").select(
        "group", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int").alias("slice"), "id", "vector")
    groups = F.broadcast(plan.select("group", "slices").distinct())
    queries = placed.where(asked).join(groups, F.col("cell") == F.col("group")).select(
        "group", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "id", "vector")

    def best(table: pa.Table) -> pa.Table:
        out = []
        ours, theirs = table.filter(table.column("query")), table.filter(pc.invert(table.column("query")))
        ids, asked = theirs.column("id").to_numpy(), ours.column("id").to_numpy()
        if len(ids) and len(asked):
            vectors, wanted = _matrix(theirs.column("vector"), size), _matrix(ours.column("vector"), size)
            for first in range(0, len(asked), 256):
                scores = _products(wanted[first:first + 256], vectors)
                for query, row in zip(asked[first:first + 256].tolist(), scores, strict=True):
                    bound = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                    near = np.flatnonzero((row >= bound) & (ids != query))
                    near = near[np.lexsort((ids[near], -row[near]))[:k]]
                    out += [(query, v, s) for v, s in zip(ids[near].tolist(), row[near].tolist(), strict=True)]
        return pa.table([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])

    both = data.withColumn("query", F.lit(False)).union(queries.withColumn("query", F.lit(True)))
    found = both.groupBy("group", "slice").applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def highest_products(vectors: DataFrame, k: int = 5, every: int = 50, id_col: str = "vec_id",
                     vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Queries are the vectors whose id is divisible by ``every``; candidates all
    others. Components count as floor(scale * x). Returns query_id, rank, vec_id
    and score; ties go to the smaller id. Vectors that are null or hold null or
    non-finite components, and rows without id, take no part; vectors of
    different dimensions are never compared. A query with fewer candidates gets
    them all. Other columns are not read.
    """
    x = F.col(vector_col)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < F.lit(float("inf"))))
    whole = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & fine).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"))
    sizes = [r[0] for r in whole.select(F.size("vector")).distinct().collect()]  # one row a dimension
    out = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for size in sorted(sizes):
        out = out.union(_search(whole.where(F.size("vector") == size), size, k, every))
    return out


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best matches of every fiftieth vector of ``embeddings``."""
    return highest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
