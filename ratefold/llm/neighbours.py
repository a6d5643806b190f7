"""Approximate nearest neighbours along shifted space-filling curves.

Each ordering turns the vectors by a random rotation, keeps a few coordinates,
shifts them, and sorts by their position on a Hilbert curve, which keeps near
points near. The curve of each ordering is cut into ``WINDOWS`` key ranges of
equal size, or fewer, so that each holds more vectors than an answer. A query looks at the ranges around its own in every ordering; what
they hold is ranked by exact distance on the original vectors and merged.

Equal vectors are searched as one, so a vector that fills a third of the table
costs as much as any other. Each keeps the smallest ids that any answer can
need. Large key ranges are split over tasks, and queries stream past them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratefold.llm.arrays import mix
from ratefold.llm.tables import read, stored

ORDERINGS = 10
COORDINATES = 4
BITS = 10
#: Most key ranges of an ordering.
WINDOWS = 40
#: Windows that a query looks at on either side of its own.
REACH = 4
#: Vectors that a task holds in memory at once.
BLOCK_ROWS = 4096
#: Rows from which the coordinates' ranges are taken; every vector is indexed.
RANGE_SAMPLE = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with ``bits``-bit coordinates (Skilling's transform)."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(n):
            set_ = (x[:, k] & bit) != 0
            swap = np.where(set_, 0, (x[:, 0] ^ x[:, k]) & below)
            x[:, 0] ^= np.where(set_, below, swap)
            x[:, k] ^= swap
    for k in range(1, n):
        x[:, k] ^= x[:, k - 1]
    flip = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, n - 1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = (key << 1) | ((x[:, k] >> level) & 1)
    return key


class Curves:
    """The orderings: rotations, shifts and coordinate ranges, alike on every machine."""

    def __init__(self, sample: np.ndarray, orderings: int = ORDERINGS):
        rng, size = np.random.default_rng(11), sample.shape[1]
        kept = min(COORDINATES, size)
        self.turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :kept] for _ in range(orderings)]
        self.shifts = rng.random((orderings, kept))
        placed = [sample @ turn for turn in self.turns]
        self.low = [p.min(axis=0) for p in placed]
        self.width = [np.maximum(p.max(axis=0) - p.min(axis=0), 1e-12) for p in placed]

    def keys(self, vectors: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Each ordering's keys; hashed ids in the low bits part the vectors of one cell."""
        tie = (mix(ids.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
        for turn, shift, low, width in zip(self.turns, self.shifts, self.low, self.width, strict=True):
            place = ((vectors @ turn - low) / width + shift) / 2
            yield (hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1), BITS) << 20) | tie


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the k nearest vectors' ids and distances, equal distances by id."""
    rough = (queries**2).sum(axis=1)[:, None] - 2 * queries @ vectors.T + (vectors**2).sum(axis=1)
    k = min(k, len(ids))
    limit = np.partition(rough, k - 1, axis=1)[:, k - 1] + 1e-9 * (1 + np.abs(rough).max(axis=1))
    for query, row, most in zip(queries, rough, limit, strict=True):
        near = np.flatnonzero(row <= most)  # rounding in the matrix product cannot drop a vector
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], distance))[:k]
        yield ids[near][order], distance[order]


def search(embeddings: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The k nearest rows of ``embeddings`` found for each row that fits the SQL condition ``is_query``.

    Result: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``, the Euclidean
    distance in double precision; equal distances go by ``vec_id``. A row is
    no neighbour of itself, but its copies under other ids are. Vectors that are
    NULL, empty, all zero, hold a NULL or non-finite number, or have another length
    than most take no part. With fewer than k other rows all of them are returned.
    """
    spark = embeddings.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>").alias("vector"), F.expr(is_query).alias("queried")).where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths.size if lengths else 1
    rows = rows.where(F.size("vector") == size)

    # Of equal vectors only the k+1 smallest ids can be in an answer; that limit applies before the shuffle.
    first = F.row_number().over(Window.partitionBy("vector", "queried").orderBy("vec_id"))
    few = rows.withColumn("place", first).where(F.col("place") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.min("vec_id").alias("id"), F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"), F.max("queried").alias("queried")))
    total = distinct.count()
    sample = distinct.select("vector").orderBy(F.xxhash64("id")).limit(RANGE_SAMPLE).toArrow().column("vector").combine_chunks() if total else None
    curves = Curves(_matrix(sample, size) if total else np.zeros((1, size)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for number, key in enumerate(curves.keys(_matrix(batch.column("vector"), size), ids)):
                yield pa.record_batch({"ordering": pa.array(np.full(len(ids), number, dtype=np.int32)), "key": pa.array(key), "id": batch.column("id"), "queried": batch.column("queried"), "vector": batch.column("vector")})

    placed = distinct.select("id", "queried", "vector").mapInArrow(place, "ordering int, key bigint, id bigint, queried boolean, vector array<float>")
    # Each window has more than k vectors, so those next to a query's own hold k on either side of it.
    windows = min(WINDOWS, max(1, total // (k + 1)))
    reached = min(windows, 2 * REACH + 1)
    cuts = [i / windows for i in range(1, windows)]
    edges = {r.ordering: r.edges for r in placed.groupBy("ordering").agg(F.percentile_approx("key", cuts, 10_000).alias("edges")).collect()} if cuts else {}
    parts = max(1, math.ceil(total / (windows * BLOCK_ROWS)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its own window, and each query to all parts of the windows it looks at."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ordering = batch.column("ordering").to_numpy()
            key, ids, queried = batch.column("key").to_numpy(), batch.column("id").to_numpy(), batch.column("queried").to_numpy(zero_copy_only=False).astype(bool)
            window = np.empty(len(key), dtype=np.int64)
            for number in np.unique(ordering):
                own = ordering == number
                window[own] = np.searchsorted(np.array(edges.get(number, [])), key[own])
            rows, asks = [np.arange(len(key))], [np.zeros(len(key), dtype=bool)]
            task = [(ordering * windows + window) * parts + mix(ids.astype(np.uint64)).astype(np.int64) % parts]
            asking = np.flatnonzero(queried)
            start = np.clip(window[asking] - REACH, 0, windows - reached)
            for step in range(reached * parts):
                rows.append(asking)
                asks.append(np.ones(len(asking), dtype=bool))
                task.append((ordering[asking] * windows + start) * parts + step)
            rows = pa.array(np.concatenate(rows))
            yield pa.record_batch({"task": pa.array(np.concatenate(task)), "asks": pa.array(np.concatenate(asks)), "id": batch.column("id").take(rows), "vector": batch.column("vector").take(rows)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a task come before its queries; memory holds one task's vectors."""
        current, ids, vectors = None, [], []
        for batch in batches:
            tasks, asks = batch.column("task").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            own, matrix = batch.column("id").to_numpy(), _matrix(batch.column("vector"), size)
            cuts = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tasks)], strict=True):
                if a == b:
                    continue
                if tasks[a] != current:
                    current, ids, vectors = tasks[a], [], []
                if not asks[a]:
                    ids.append(own[a:b])
                    vectors.append(matrix[a:b])
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for c in range(a, b, 256):
                        found = list(nearest(matrix[c : min(c + 256, b)], vectors[0], ids[0], k + 1))
                        yield pa.record_batch({"query": pa.array(np.repeat(own[c : min(c + 256, b)], [len(f[0]) for f in found])), "id": pa.array(np.concatenate([f[0] for f in found])), "score": pa.array(np.concatenate([f[1] for f in found]))})

    dealt = placed.mapInArrow(deal, "task bigint, asks boolean, id bigint, vector array<float>")
    found = dealt.repartition("task").sortWithinPartitions("task", "asks").mapInArrow(compare, "query bigint, id bigint, score double")

    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    merged = found.distinct().withColumn("place", best).where(F.col("place") <= k + 1).drop("place")
    members = merged.join(distinct.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    answers = members.withColumn("place", best).where(F.col("place") <= k + 1).select("query", "id", "score")

    asked = rows.where("queried").select(F.col("vec_id").alias("query_id"), "vector").join(distinct.select("vector", F.col("id").alias("query")), "vector").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    result = asked.join(answers, "query").where("id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return result.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embeddings_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth row of ``embeddings``."""
    return search(read(spark, folder, "embeddings"), "vec_id % 100 = 0")
