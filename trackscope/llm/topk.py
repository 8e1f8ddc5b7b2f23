"""Exact nearest vectors by inner product, as tiled matrix products.

Query vectors and candidates are packed into blocks.  Each pair of a query
block and a candidate block is one tile: a matrix product, of which only the
best few per query are kept.  Those short lists merge first within each task,
then over all tasks.  The grid of tiles is spread so that a task never holds
more than one tile.

Components are turned into whole numbers first, so scores are exact and ties
real; ties go to the smaller id.  Defined cases: vectors that are null or empty
or hold a null or non-finite component take no part, nor do vectors without an
id; only vectors of equal length are compared; a row never finds itself, but rows
that repeat its id are found like all others, and each such query has a list of
its own; queries without candidates give no rows; scores beyond a long's range take its limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackscope.llm.columns import shuffle_width
from trackscope.llm.staging import stage

SCALE = 256
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
BLOCKS = "size int, block int, ids binary, numbers binary, vectors binary"
LISTS = "query_no long, query_id long, vec_id long, score long, own boolean"


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """Usable vectors with each component as floor(256 * component)."""
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & usable)
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
                    .alias("vector")))


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Gather vectors of equal length into matrices of at most ``rows`` rows.

    ``vectors`` has (vec_id, vector, number); the number comes along unchanged.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        made = 0

        def block(size: int) -> pa.RecordBatch:
            group = sorted(waiting.pop(size), key=lambda x: x[:2])
            ids, numbers = (np.array([row[i] for row in group], np.int64) for i in (0, 1))
            return pa.RecordBatch.from_pydict({
                "size": pa.array([size], pa.int32()), "block": pa.array([made], pa.int32()),
                "ids": [ids.tobytes()], "numbers": [numbers.tobytes()],
                "vectors": [np.array([v for *_, v in group]).tobytes()]})

        for batch in batches:
            values, starts = batch.column(1).flatten().to_numpy(), np.cumsum(
                [0, *batch.column(1).value_lengths().to_pylist()])
            for i, (key, number) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                vector = values[starts[i]:starts[i + 1]].copy()
                waiting.setdefault(len(vector), []).append((key, number, vector))
                if len(waiting[len(vector)]) == rows:
                    yield block(len(vector))
                    made += 1
        for size in list(waiting):
            yield block(size)
            made += 1

    return vectors.mapInArrow(pack, BLOCKS)


def exact_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit whole numbers, exact whatever the components' size."""
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < 2.0 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    if bound < 2.0 ** 63:
        return queries.astype(np.int64) @ candidates.astype(np.int64).T
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries).dot(whole(candidates).T)
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) places of each query's ``k`` best candidates, ties to the first."""
    found = []
    for row in scores:
        places = np.arange(len(row))
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            places = np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]])
        found.append(places)
    return np.repeat(np.arange(len(found)), [len(p) for p in found]), np.concatenate(found)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query vector its ``k`` highest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` as ``whole_vectors`` makes them,
    ``is_query`` tells which of them are queries.  A query meets itself among the
    candidates, so each list holds one more than ``k`` until that row is taken out: one
    of the query's id and vector.
    """
    tasks = shuffle_width(vectors)
    shards = pack_blocks(vectors.withColumn("number", F.lit(0).cast("long")), CANDIDATE_BLOCK).withColumn(
        "slot", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    # Every slot gets each query block once, and its own share of the candidates.
    numbered = stage(vectors.where(is_query).withColumn("number", F.monotonically_increasing_id()),
                     "query_vectors")
    queries = (pack_blocks(numbered, QUERY_BLOCK)
               .select("size", F.col("ids").alias("query_ids"), F.col("numbers").alias("query_nos"),
                       F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<long>")).alias("slot")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_nos, query_ids, ids = (np.frombuffer(row[c], np.int64)
                                             for c in ("query_nos", "query_ids", "ids"))
                a, b = (np.frombuffer(row[c]).reshape(-1, row["size"]) for c in ("queries", "vectors"))
                scores = exact_products(a, b)
                i, j = best_of_tile(scores, k + 1)
                own = query_ids[i] == ids[j]
                own[own] = (a[i[own]] == b[j[own]]).all(axis=1)
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, (query_nos[i], query_ids[i], ids[j], scores[i, j], own))),
                    ["query_no", "query_id", "vec_id", "score", "own"])

    tiles = shards.join(queries.hint("merge"), ["size", "slot"])
    lists = tiles.select("size", "query_nos", "query_ids", "queries", "ids", "vectors").mapInArrow(multiply, LISTS)
    # Spark cuts each task's lists to rank k + 1 before the shuffle, then merges them.
    query = Window.partitionBy("query_no")
    place = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    itself = F.coalesce(F.min(F.when(F.col("own"), F.col("place"))).over(query), F.lit(k + 2))
    rank = F.col("place") - (F.col("place") > F.col("itself")).cast("int")
    return (lists.withColumn("place", place).where(F.col("place") <= k + 1).withColumn("itself", itself)
            .where(F.col("place") != F.col("itself")).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
