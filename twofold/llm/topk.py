"""Exact top-k search over integer vectors with MaxScore.

Each dimension is a term.  Within a block of candidates its contribution to a
query's score lies between two bounds.  A query's essential terms are those
without which a candidate can still reach the query's current k-th score: they
are summed for all candidates.  The other terms are looked up only while a
candidate can still compete.

Queries and candidates form a grid of blocks.  Each block of queries first
meets one block of candidates.  The k-th scores found there go along to all
other blocks, which return only what reaches them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch

BLOCK_BYTES = 4 << 20
QUERIES_TOGETHER = 128
CANDIDATES_TOGETHER = 8192
TERMS_TOGETHER = 16
PROBED_SHARE = 16  # terms are looked up singly once fewer than one pair in so many competes
NO_FLOOR = -(1 << 62)


def _competitors(queries: np.ndarray, rows: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, candidate, score)`` of all pairs that reach what their query needs."""
    low, high, width = rows.min(0), rows.max(0), rows.shape[1]
    least, most = np.minimum(queries * low, queries * high), np.maximum(queries * low, queries * high)
    # most that the terms from each place on can still add
    rest = np.zeros((len(queries), width + 1), rows.dtype)
    rest[:, :-1] = np.cumsum(most[:, ::-1], 1)[:, ::-1]
    if (rest[:, 0] < need).all():
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, rows.dtype)
    # a candidate that gains nothing from the essential terms cannot reach the score by the others
    gained = np.cumsum((most - least)[:, ::-1], 1)[:, ::-1] + least.sum(1)[:, None]
    at = int((gained >= need[:, None]).sum(1).max(initial=0))
    score = queries[:, :at] @ rows[:, :at].T
    while True:
        query, candidate = np.nonzero(score >= (need - rest[:, at])[:, None])
        if at == width or len(query) * PROBED_SHARE <= score.size:
            break
        terms = slice(at, min(width, at + TERMS_TOGETHER))
        score += queries[:, terms] @ rows[:, terms].T
        at = terms.stop
    score = score[query, candidate]
    while at < width and len(query):
        terms = slice(at, min(width, at + TERMS_TOGETHER))
        score = score + np.einsum("nt,nt->n", queries[query, terms], rows[candidate, terms])
        at = terms.stop
        competing = score + rest[query, at] >= need[query]
        query, candidate, score = query[competing], candidate[competing], score[competing]
    return query, candidate, score


def search_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Yield ``(query ids, ids, scores)`` of the best ``k`` candidates of a block for each query.

    ``ids`` ascend.  A query does not find its own id, nor scores under its floor.
    """
    terms = np.argsort(-np.abs(queries).mean(0) * (rows.max(0) - rows.min(0)), kind="stable")
    queries, rows = np.ascontiguousarray(queries[:, terms]), np.ascontiguousarray(rows[:, terms])
    for start in range(0, len(queries), QUERIES_TOGETHER):
        group, own = queries[start : start + QUERIES_TOGETHER], query_ids[start : start + QUERIES_TOGETHER]
        need = floors[start : start + QUERIES_TOGETHER].astype(rows.dtype)
        if (need == NO_FLOOR).any() and min(len(rows), CANDIDATES_TOGETHER) >= k:
            sample = group @ rows[:CANDIDATES_TOGETHER].T
            sample[own[:, None] == ids[None, :CANDIDATES_TOGETHER]] = NO_FLOOR
            need = np.maximum(need, np.partition(sample, -k, axis=1)[:, -k])
        query, found, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, rows.dtype)
        for first in range(0, len(rows), CANDIDATES_TOGETHER):
            part = slice(first, first + CANDIDATES_TOGETHER)
            i, j, s = _competitors(group, rows[part], need)
            other = ids[part][j] != own[i]
            query, found, score = np.append(query, i[other]), np.append(found, ids[part][j[other]]), np.append(score, s[other])
            order = np.lexsort((found, -score, query))
            begins = np.searchsorted(query[order], np.arange(len(group) + 1))
            order = order[np.arange(len(order)) - begins[query[order]] < k]
            query, found, score = query[order], found[order], score[order]
            ends = np.searchsorted(query, np.arange(len(group)), "right")
            full = np.bincount(query, minlength=len(group)) == k
            # later candidates have larger ids, so they must score higher than the k-th
            need[full] = np.maximum(need[full], score[ends[full] - 1] + 1)
        yield own[query], found, score.astype(np.int64)


def _packer(width: int, kind: str):
    """Pack the vectors of a block into one row, by ascending id; shorter vectors are filled up with zeros."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(sizes), width), kind)
        matrix[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        packed = [table[c].to_numpy().astype("<i8").tobytes() for c in ("vec_id", "floor")]
        return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32())} | {c: pa.array([b], pa.binary()) for c, b in zip(("ids", "floors", "matrix"), [*packed, matrix.tobytes()])})

    return pack


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers).  Rows with
    a null id, a null vector or a null component take no part; a query never
    finds its own id.  Equal scores go by the smaller id.  An id that is there
    repeatedly is found once for each row, but asks once, with its smallest
    vector.  All queries meet all vectors, block by block; a block holds about
    ``block_bytes`` of components, in the smallest integer type that fits.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    n, asking, width, top, bottom = usable.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    width, largest = max(1, width or 0), max(top or 0, -(bottom or 0))
    kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if largest <= np.iinfo(t).max or t == "<i8")
    highest = 2 * width * largest**2
    exact = np.float32 if highest < 2**24 else np.float64 if highest < 2**53 else np.int64
    per_block = max(1, block_bytes // (width * np.dtype(kind).itemsize))
    side = math.isqrt(spark.sparkContext.defaultParallelism - 1) + 1  # small tables too give every core a pair of blocks
    blocks, query_blocks = max(side, -(-n // per_block)), max(side, -(-asking // per_block))

    scratch, pack = Scratch(spark, "nearest"), _packer(width, kind)

    def packed(rows: DataFrame, count: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block")
        return rows.select("vec_id", "floor", "vector", block).groupBy("block").applyInArrow(pack, "block int, ids binary, floors binary, matrix binary")

    def search(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids, query_ids, floors = (np.frombuffer(r[c], "<i8") for c in ("ids", "query_ids", "floors"))
                rows, queries = (np.frombuffer(r[c], kind).reshape(-1, width).astype(exact) for c in ("matrix", "query_matrix"))
                for found in search_block(queries, query_ids, floors, rows, ids, k):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    candidates = scratch.table(packed(usable.withColumn("floor", F.lit(NO_FLOOR)), blocks).drop("floors"), "candidates")
    asked = usable.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    tasks = min(blocks * query_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def met(queries: DataFrame, pairs: Column) -> DataFrame:
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = candidates.withColumn("query_block", every(query_blocks)).where(pairs)
        right = packed(queries, query_blocks).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), "floors", F.col("matrix").alias("query_matrix")).withColumn("block", every(blocks)).where(pairs)
        keys = ["block", "query_block"]
        return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).mapInArrow(search, "query_id long, vec_id long, score long")

    own = F.col("block") == F.col("query_block") % blocks
    first = scratch.table(met(asked.withColumn("floor", F.lit(NO_FLOOR)), own), "first-scores")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = met(asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(NO_FLOOR))), ~own)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(others).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
