"""Exact search for the greatest inner products by the threshold algorithm.

Vectors are dealt into blocks.  A block keeps, for each dimension, the list of
its vectors by value.  All lists are read from both ends at once, one depth after
another, and every vector met on the way is scored in full.  What no list has
shown yet can't score more than the sum, over the dimensions, of the query's value
times the value at the present depth.  A query is done with a block once that
bound is below its kth best score.

The order in which the lists show a block's vectors is the same for all queries,
so it is worked out once, and many queries read the lists together as one matrix
product.  Equal vectors are scored once, however many rows have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.store import ship_package, stored
from termsift.operators.index import salted_join

SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
BLOCKS_A_TASK = 4
FIRST_DEPTH = 16
LISTS = "block int, rows binary, ids array<bigint>, keys array<binary>, ends array<bigint>, limits binary"
MOST_NORM = 2.0**62  # of the squares' sum: any two such vectors' product fits a long


def whole_vector(embedding: Column, scale: int = SCALE) -> Column:
    """Each component scaled and rounded down; null for a vector that takes no part."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    norm = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)  # null, NaN or infinite if a component is
    return F.when((norm <= MOST_NORM) & ~F.isnan(norm), F.transform(scaled, lambda x: F.floor(x)))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    n = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(n), width), np.int64)
    out[np.arange(width) < n[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after that size."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    size = next(s for s in (1, 2, 4, 8) if most < 1 << 8 * s - 1)
    return bytes([size]) + values.astype(f"<i{size}").tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(-1, width) if width else np.zeros((0, 0), np.int64)


def reading_order(rows: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """The order in which the lists show the rows, and how many they have shown at depths 16, 32, 64, ...

    The last result has the greatest and the least values of what isn't shown yet before each of those steps.
    """
    n, width = rows.shape
    depth = np.full(n, n)
    for d in range(width):
        place = np.empty(n, np.int64)
        place[np.argsort(rows[:, d], kind="stable")] = np.arange(n)
        np.minimum(depth, np.minimum(place, n - 1 - place), out=depth)
    order = np.argsort(depth, kind="stable")
    ends, step = [], FIRST_DEPTH
    while not ends or ends[-1] < n:
        ends.append(int(np.searchsorted(depth[order], step)) if width else n)
        step *= 2
    rest = [rows[order[start:]] for start in [0, *ends[:-1]]]
    return order, ends, np.concatenate([[r.max(axis=0), r.min(axis=0)] for r in rest])


class Best:
    """The ``k`` best-scoring vectors of each query, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score, self.place = (np.zeros(0, np.int64) for _ in range(4))
        self.least = np.full(queries, -np.inf)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, place: int) -> None:
        """Take the scores of ``ids`` (columns, the first of them at ``place``) for ``queries`` (rows)."""
        enough = self.least[queries]
        if len(ids) > self.k:
            enough = np.maximum(enough, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= enough[:, None])
        query = np.concatenate([self.query, queries[row]])
        found = np.concatenate([self.id, ids[column]])
        places = np.concatenate([self.place, place + column])
        score = np.concatenate([self.score, scores[row, column].astype(np.int64)])
        order = np.lexsort((found, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.query, self.id, self.score, self.place = query[order], found[order], score[order], places[order]
        full = rank == self.k - 1
        self.least[self.query[full]] = self.score[full]


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return queries.astype(kind) @ rows.astype(kind).T


def read_lists(best: Best, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, ends: list[int], limits: np.ndarray, place: int) -> None:
    """Search one block, whose ``rows`` are in reading order, for all queries that it may still have something for."""
    start, left = 0, np.arange(len(queries))
    positive, negative = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    for end, most, least in zip(ends, limits[::2].astype(float), limits[1::2].astype(float), strict=True):
        bound = positive[left] @ most + negative[left] @ least
        slack = 1e-12 * (positive[left] @ np.abs(most) - negative[left] @ np.abs(least))
        left = left[bound + slack >= best.least[left]]
        if not len(left):
            return
        if end > start:
            best.add(left, ids[start:end], products(queries[left], rows[start:end]), place + start)
        start = end


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """``vector, key, ids`` of the rows' distinct vectors, with the ``k`` least ids that have each."""
    some = Window.partitionBy("vector").orderBy("vec_id")
    return (
        rows.withColumn("_n", F.row_number().over(some))
        .where(F.col("_n") <= k)
        .groupBy("vector")
        .agg(F.first("key").alias("key"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )


def with_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector, key`` of the distinct rows that take part."""
    rows = table.select("vec_id", whole_vector(F.col("embedding"), scale).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    return rows.distinct().withColumn("key", F.unhex(F.md5(F.array_join(F.col("vector").cast("array<string>"), ","))))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of ``vectors`` of greatest inner product.

    Both tables have ``vec_id bigint`` and ``embedding`` (an array of numbers), of which
    ``floor(scale * x)`` counts.  A query isn't compared with its own row, the one of equal id and vector.
    Ties go to the smaller ``vec_id``; a query gets fewer rows if there are fewer.

    Rows without id or vector take no part, nor do vectors with a null or non-finite component or so
    large that products don't fit a long.  A shorter vector counts as filled up with zeros.  Exact
    repeats of a row count once; an id with several vectors is a row for each.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = stored(with_vectors(vectors, scale), "vectors")
    asked = stored(with_vectors(queries, scale), "queries")
    # One more than wanted: a query's own row may be among them.
    keep = k + 1
    distinct = stored(distinct_vectors(rows, keep), "distinct-vectors")
    wanted = asked.dropDuplicates(["key"]).select("key", "vector")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_wanted, wanted_width = wanted.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, wanted_width or 0, 1)
    shares, batches = -(-n // (block_rows * BLOCKS_A_TASK)) or 1, -(-n_wanted // QUERY_ROWS) or 1

    def pack_block(table):
        vectors, ids = matrix(table.column("vector"), width), table.column("ids").combine_chunks()
        order, ends, limits = reading_order(vectors)
        keys = table.column("key").to_pylist()
        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        return pa.table(
            {
                "block": table.column("block")[:1],
                "rows": pa.array([packed(vectors[order])], pa.binary()),
                "ids": pa.array([first[order]], pa.list_(pa.int64())),
                "keys": pa.array([[keys[i] for i in order]], pa.list_(pa.binary())),
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "limits": pa.array([packed(limits)], pa.binary()),
            }
        )

    def pack_queries(table):
        return pa.table(
            {
                "batch": table.column("batch")[:1],
                "rows": pa.array([packed(matrix(table.column("vector"), width))], pa.binary()),
                "keys": pa.array([table.column("key").to_pylist()], pa.list_(pa.binary())),
            }
        )

    def search(queries, blocks):
        names = ["key", "vector_key", "first_id", "score"]
        if not len(queries) or not len(blocks):
            return pa.table([pa.array([], t) for t in (pa.binary(), pa.binary(), pa.int64(), pa.int64())], names)
        asked, keys = unpacked(queries.column("rows")[0].as_py(), width), queries.column("keys")[0].as_py()
        best, held = Best(len(keys), keep), []
        for i in range(len(blocks)):
            data, ids, ends, limits = (blocks.column(c)[i].as_py() for c in ("rows", "ids", "ends", "limits"))
            read_lists(best, asked, unpacked(data, width), np.array(ids), ends, unpacked(limits, width), len(held))
            held += blocks.column("keys")[i].as_py()
        found = [[keys[q] for q in best.query], [held[p] for p in best.place]]
        return pa.table([*(pa.array(f, pa.binary()) for f in found), pa.array(best.id), pa.array(best.score)], names)

    def dealt(by: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")

    blocks = distinct.withColumn("block", dealt("key", shares * BLOCKS_A_TASK)).groupBy("block")
    lists = stored(blocks.applyInArrow(pack_block, LISTS), "sorted-lists")
    packs = wanted.withColumn("batch", dealt("key", batches)).groupBy("batch")
    packs = stored(packs.applyInArrow(pack_queries, "batch int, rows binary, keys array<binary>"), "query-batches")
    # Every batch of queries meets every share of the blocks.
    each_share, each_batch = (F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (shares, batches))
    left = packs.withColumn("share", each_share).groupBy("batch", "share")
    right = lists.withColumn("share", F.col("block") % shares).withColumn("batch", each_batch).groupBy("batch", "share")
    found = left.cogroup(right).applyInArrow(search, "key binary, vector_key binary, first_id bigint, score bigint")

    order = Window.partitionBy("key").orderBy(F.desc("score"), "first_id")
    best = found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep)
    return ranked(best, distinct.select(F.col("key").alias("vector_key"), "ids"), asked, k)


def ranked(best: DataFrame, holders: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The rows that hold each query's best vectors, its own row left out."""
    hit = F.struct((-F.col("score")).alias("minus"), "vec_id", "vector_key")
    hits = (
        best.join(holders, "vector_key")
        .select("key", "score", "vector_key", F.explode("ids").alias("vec_id"))
        .groupBy("key")
        .agg(F.slice(F.sort_array(F.collect_list(hit)), 1, k + 1).alias("hits"))
    )
    answered = salted_join(asked.select("key", F.col("vec_id").alias("query_id")), hits, ["key"], "query_id")
    others = F.filter("hits", lambda h: (h["vec_id"] != F.col("query_id")) | (h["vector_key"] != F.col("key")))
    each = answered.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("pos", "hit"))
    return each.select("query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
