"""Exact top-k search by inner product, through global score histograms.

Every query is scored against every candidate, but no score leaves its task
until the k-th best value is known. Each pass counts the scores of a query
in `BINS` equal bins; the summed counts say which bin holds its k-th best
score, and the next pass divides only that bin. Once bins are one wide the
k-th score is exact. A last pass returns the candidates at or above it, and
ties are broken by the smaller id.

A task reports only the bins down to its own k-th best score: the global
k-th best score cannot lie below that. So a pass moves at most k rows per
query and task, however many candidates there are.

Queries are taken in blocks of `QUERY_BLOCK`, the bound of everything that
is sent to all tasks or held by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.sources.storage import new_folder, store_table

QUERY_BLOCK = 2048
BINS = 256
TILE_SCORES = 1 << 20

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows whose id or vector is null, or whose vector holds a null, NaN or
    infinite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .select(F.col(id_col).cast("bigint").alias("vec_id"),
                F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    )


class _Block:
    """A block of queries with, per query, the score range [low, high) of its k-th best score."""

    def __init__(self, rows: list, k: int, reach: int):
        self.k = k
        self.ids = np.array([r["vec_id"] for r in rows], dtype=np.int64)  # ascending
        self.width = max(1, -(-(2 * reach + 1) // BINS))
        self.low = np.full(len(rows), -reach, dtype=np.int64)
        self.high = self.low + self.width * BINS
        self.above = np.zeros(len(rows), dtype=np.int64)  # scores at or over `high`
        sizes = np.array([len(r["vector"]) for r in rows])
        self.by_size = {
            int(n): (np.flatnonzero(sizes == n),
                     np.array([r["vector"] for r in rows if len(r["vector"]) == n], dtype=np.int64).reshape(-1, n))
            for n in np.unique(sizes)
        }

    def tiles(self, batches: Iterator[pa.RecordBatch]):
        """(query positions, candidate ids, scores, which scores count) for blocks of candidates."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            vectors = batch.column(1)
            starts = vectors.offsets.to_numpy()
            flat = vectors.values.to_numpy(zero_copy_only=False)
            sizes = np.diff(starts)
            for size, (at, matrix) in self.by_size.items():
                rows = np.flatnonzero(sizes == size)
                step = max(1, TILE_SCORES // len(at))
                for i in range(0, len(rows), step):
                    part = rows[i:i + step]
                    values = flat[starts[part][:, None] + np.arange(size)]
                    scores = _inner(values, matrix)
                    yield at, ids[part], scores, ids[part][:, None] != self.ids[at][None, :]


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; float64 is exact, and faster, as long as sums stay under 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _bin_counts(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        counts = np.zeros((len(block.ids), BINS), dtype=np.int64)
        for at, _, scores, counted in block.tiles(batches):
            row, col = np.nonzero(counted & (scores >= block.low[at]) & (scores < block.high[at]))
            bins = (scores[row, col] - block.low[at][col]) // block.width
            counts += np.bincount(at[col] * BINS + bins, minlength=counts.size).reshape(counts.shape)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (higher < block.k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(bins.astype(np.int32)), pa.array(counts[query, bins])],
            ["query", "bin", "n"])

    return count


def _at_or_above(shared):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = np.empty((3, 0), dtype=np.int64)  # query, score, candidate
        for at, ids, scores, counted in block.tiles(batches):
            row, col = np.nonzero(counted & (scores >= block.low[at]))
            if len(row):
                best = np.hstack([best, np.array([at[col], scores[row, col], ids[row]])])
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                first = np.searchsorted(best[0], best[0], side="left")
                best = best[:, np.arange(best.shape[1]) - first < block.k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
            ["query_id", "vec_id", "score"])

    return pick


def _search_block(candidates: DataFrame, block: _Block) -> DataFrame:
    spark = candidates.sparkSession
    sc = spark.sparkContext
    while True:
        counts = (candidates.mapInArrow(_bin_counts(sc.broadcast(block)), "query int, bin int, n bigint")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("query").orderBy(F.col("bin").desc())
        kth = (counts.withColumn("reached", F.sum("n").over(downwards))
               .join(F.broadcast(_missing(spark, block)), "query")
               .where((F.col("reached") >= F.col("missing")) & (F.col("reached") - F.col("n") < F.col("missing")))
               .select("query", "bin", (F.col("reached") - F.col("n")).alias("over")))
        # One row per query of the block at most. A query without k candidates
        # has none, and keeps its range from the lowest score on.
        found = kth.toArrow()
        query, bins = found["query"].to_numpy(), found["bin"].to_numpy()
        block.low[query] += bins * block.width
        block.above[query] += found["over"].to_numpy()
        block.high[query] = block.low[query] + block.width
        few = np.setdiff1d(np.arange(len(block.ids)), query)
        block.high[few] = block.low[few]
        if block.width == 1:
            break
        block.width = -(-block.width // BINS)
    best = candidates.mapInArrow(_at_or_above(sc.broadcast(block)), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= block.k)
            .select("query_id", "rank", "vec_id", "score"))


def _missing(spark, block: _Block) -> DataFrame:
    """How many more of the best scores each query needs below its current range's top."""
    table = pa.table({"query": pa.array(np.arange(len(block.ids)), pa.int32()),
                      "missing": pa.array(block.k - block.above)})
    return spark.createDataFrame(table)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    `vectors` and `queries` have vec_id (bigint) and vector (array<bigint>),
    without nulls, as `quantized` returns them. A query's own id is never
    among its results. Returns (query_id, rank from 1, vec_id, score); equal
    scores are ranked by vec_id. A query with fewer than k candidates gets
    all of them. Only vectors of the query's length are its candidates. An
    id that comes with several rows is a candidate once per row, and as a
    query stands for its smallest vector. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    candidates = store_table(vectors.select("vec_id", "vector"), "topk-vectors")
    asked = store_table(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "topk-queries")

    def longest(df: DataFrame) -> float:
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        return df.agg(F.max(F.sqrt(squares))).first()[0] or 0.0

    reach = min(int(longest(candidates) * longest(asked) * 1.000001) + 1, 2**61)
    path, after = new_folder(spark, "topk-results"), None
    while True:
        rest = asked if after is None else asked.where(F.col("vec_id") > after)
        rows = rest.orderBy("vec_id").limit(QUERY_BLOCK).collect()
        if rows:
            _search_block(candidates, _Block(rows, k, reach)).write.mode("append").parquet(path)
            after = rows[-1]["vec_id"]
        if len(rows) < QUERY_BLOCK:
            break
    if after is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(path)
