"""Nearest neighbours by largest inner product with multiprobe p-stable hashing.

Each of a few tables cuts space into buckets by random projections.  A query
looks into its own bucket and into perturbed ones, in the order in which they
are most likely to hold near vectors.  The vectors of all buckets that a query
visits are compared with it exactly, bucket by bucket and on the executors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.texts import mix
from cumulus.sources.storage import run_folder

TABLES = 6
PROJECTIONS = 6
WIDTH = 2.0
PROBES = 48
#: Vectors compared together; larger buckets are dealt to several tasks.
BLOCK_ROWS = 4096
_QUERIES_AT_ONCE = 512


@lru_cache(maxsize=4)
def projections(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The random directions and shifts of a table for vectors of one size."""
    rng = np.random.default_rng((table, size))
    return rng.normal(size=(size + 1, PROJECTIONS)), rng.uniform(0, WIDTH, PROJECTIONS)


@lru_cache(maxsize=1)
def probe_order(probes: int = PROBES, count: int = PROJECTIONS) -> list[tuple[int, ...]]:
    """Sets of perturbations from the likeliest on.

    A perturbation is named by its rank among the distances from the query to
    the two borders of its bucket in each projection.  Sets are compared by the
    expected sum of the squared distances.
    """
    low = np.arange(1, count + 1)
    near = low * (low + 1) / (4 * (count + 1) * (count + 2))
    high = np.arange(count, 0, -1)
    far = 1 - high / (count + 1) + high * (high + 1) / (4 * (count + 1) * (count + 2))
    cost = np.append(near, far)
    found: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(found) < probes:
        _, chosen = heapq.heappop(heap)
        if all(2 * count - 1 - i not in chosen for i in chosen):  # not both borders of one projection
            found.append(chosen)
        following = chosen[-1] + 1
        if following < 2 * count:
            for new in ((*chosen[:-1], following), (*chosen, following)):
                heapq.heappush(heap, (cost[list(new)].sum(), new))
    return found


def _keys(cells: np.ndarray, table: int, size: int) -> np.ndarray:
    key = np.full(len(cells), table * 65_537 + size, np.uint64)
    for column in cells.T:
        key = mix(key * np.uint64(31) + column.astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def bucket_keys(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The bucket of each vector in each table.

    One more component gives all vectors the same length, so that the nearest
    by distance is the one of largest inner product.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    scaled, size = np.hstack([scaled, rest]), vectors.shape[1]
    out = []
    for table in range(TABLES):
        directions, shifts = projections(table, size)
        out.append(_keys(np.floor((scaled @ directions + shifts) / WIDTH), table, size))
    return np.stack(out, axis=1)


def probe_keys(queries: np.ndarray) -> np.ndarray:
    """The buckets that each query visits in all tables."""
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    unit, size, rows = np.hstack([unit, np.zeros((len(unit), 1))]), queries.shape[1], np.arange(len(queries))
    out = []
    for table in range(TABLES):
        directions, shifts = projections(table, size)
        place = (unit @ directions + shifts) / WIDTH
        cells = np.floor(place)
        order = np.argsort(np.hstack([place - cells, 1 - place + cells]), axis=1, kind="stable")
        for chosen in probe_order():
            moved = cells.copy()
            for rank in chosen:
                border = order[:, rank]
                moved[rows, border % PROJECTIONS] += np.where(border < PROJECTIONS, -1, 1)
            out.append(_keys(moved, table, size))
    return np.stack(out, axis=1)


def _by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors as matrices, one for each number of components, and their rows."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


class Nearest:
    """The nearest vectors found so far for each query of a task."""

    def __init__(self, count: int):
        self.count, self.found, self.held = count, [], 0

    def compare(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Keep the nearest of some vectors, with exact scores."""
        rough = queries @ vectors.T
        rough[query_ids[:, None] == ids[None, :]] = -np.inf
        if len(ids) > self.count:
            limit = np.partition(rough, -self.count, axis=1)[:, -self.count]
            row, column = np.nonzero(rough >= (limit - 1e-9 * (1 + np.abs(limit)))[:, None])
        else:
            row, column = np.nonzero(np.isfinite(rough))
        held = np.isfinite(rough[row, column])
        row, column = row[held], column[held]
        # Summed in one fixed order, so that equal vectors get equal scores.
        scores = (queries[row] * vectors[column]).sum(axis=1)
        self.found.append((query_ids[row], scores, ids[column]))
        self.held += len(row)
        if self.held > 1 << 20:
            self.shrink()

    def shrink(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.found:
            return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        query, score, vector = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        new = np.append(True, (query[1:] != query[:-1]) | (vector[1:] != vector[:-1]))[: len(query)]
        query, score, vector = query[new], score[new], vector[new]
        held = np.arange(len(query)) - np.searchsorted(query, query) < self.count
        self.found = [(query[held], score[held], vector[held])]
        self.held = int(held.sum())
        return self.found[0]


def _compare_blocks(vectors: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """Compare the queries and vectors that share ``key, block``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, at, ids, held = Nearest(count), None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
            for first, last in zip(edges, np.append(edges[1:], len(keys)), strict=True):
                key, block, asks = keys[first].tolist()
                part = batch.slice(first, last - first)
                rows, table = part.column("id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(last - first, -1)
                if not asks:
                    if at != (key, block):
                        at, ids, held = (key, block), [], []
                    ids.append(rows)
                    held.append(table)
                elif at == (key, block):
                    if len(held) > 1:
                        ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    for i in range(0, len(rows), _QUERIES_AT_ONCE):
                        nearest.compare(rows[i : i + _QUERIES_AT_ONCE], table[i : i + _QUERIES_AT_ONCE], ids[0], held[0])
        query, score, vector = nearest.shrink()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)], ["query_id", "id", "score"])

    both = vectors.select("key", "block", F.lit(0).alias("asks"), "id", "vector").union(
        visits.select("key", "block", F.lit(1).alias("asks"), "id", "vector")
    )
    return both.repartition("key", "block").sortWithinPartitions("key", "block", "asks").mapInArrow(compare, "query_id long, id long, score double")


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id, rank, id, score``.

    Queries are the rows that meet ``is_query``; a query is never its own
    neighbour.  Nearest is the largest inner product, ties go to the smaller
    id.  A query that finds too few in its buckets is compared with all
    vectors.  Vectors that are null, empty or zero, or hold null or non-finite
    components, take no part, nor do rows without an id; only vectors of equal
    size are compared.  Of rows that repeat an id with equal vectors, one counts.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = (
        embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["id", "vector"])
    )
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = rows.agg(F.max(length)).first()[0] or 1.0

    # Of equal vectors only those of smallest id can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = rows.select("id", "vector").withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= count + 1).drop("nth")

    def keys(of, width: int):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    out = np.empty((batch.num_rows, width), np.int64)
                    for place, vectors in _by_size(batch.column("vector")):
                        out[place] = of(vectors)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * width, pa.int32()), pa.array(out.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "keys"])

        return work

    schema = "id long, vector array<double>, keys array<long>"
    index = candidates.mapInArrow(keys(lambda x: bucket_keys(x, longest), TABLES), schema)
    index.write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index").select("id", "vector", F.explode("keys").alias("key"))
    blocks = index.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    split = blocks.where("blocks > 1")
    placed = index.join(split, "key", "left").withColumn("block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))))

    queries = rows.where("asks").select("id", "vector")
    visits = queries.mapInArrow(keys(probe_keys, TABLES * PROBES), schema).select("id", "vector", F.explode(F.array_distinct("keys")).alias("key"))
    visits = visits.join(blocks, "key").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    _compare_blocks(placed, visits, count).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").dropDuplicates(["query_id", "id"])

    # All vectors of a query's size, in blocks, for the queries that found too few.
    sizes = candidates.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    enough = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("found"))
    short = (
        queries.withColumn("size", F.size("vector")).join(sizes, "size").join(enough, "id", "left")
        .where(F.coalesce("found", F.lit(0)) < F.least(F.lit(count), F.col("n") - 1))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n") / BLOCK_ROWS))))
        .select("id", "vector", F.col("size").cast("long").alias("key"), "block")
    )
    whole = (
        candidates.withColumn("size", F.size("vector")).join(sizes, "size")
        .select("id", "vector", F.col("size").cast("long").alias("key"), F.pmod(F.xxhash64("id"), F.floor(F.col("n") / BLOCK_ROWS) + 1).alias("block"))
    )
    short.write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    if not short.isEmpty():
        found = found.union(_compare_blocks(whole, short, count)).dropDuplicates(["query_id", "id"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
