"""Near-duplicate documents by MinHash signatures and a Hamming join over several indexes.

A signature has ``VALUES`` numbers of 16 bits; each agrees between two documents
with the probability of their Jaccard similarity. Documents with the wanted
similarity differ in so many numbers at most (up to a chance of one in some
ten thousand for a pair right at the limit), and all pairs within that distance
are found: with signatures cut into chunks, one chunk at least differs in no more
than one number. So a document has a key for each chunk and each number in it
that may differ, and such pairs share a key.

What shares a key is compared by signature. Members are first compared with one
of their key's only; that settles groups of near copies without pairing them.
Keys whose members then still belong to different groups are compared in full,
in blocks. Documents that hang together by signature are confirmed on their sets:
first the links found so far, then whatever these leave apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.arrays import mix, text_slices
from ratefold.llm.components import components
from ratefold.llm.sets import jaccard, linked, list_column, rows_of, set_ids, shingles, with_components
from ratefold.llm.tables import read, stored

VALUES = 64
#: Standard deviations above its mean that the distance of a pair at the limit may have.
MARGIN = 4.5


def largest_distance(percent: int) -> int:
    """Numbers in which the signatures of two sets of this similarity may differ."""
    differ = 1 - percent / 100
    return min(VALUES - 1, int(VALUES * differ + MARGIN * math.sqrt(VALUES * differ * (1 - differ))))


def signatures(token: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``VALUES`` 16-bit numbers for each set; zeros for an empty one."""
    found = np.zeros((len(bounds) - 1, VALUES), dtype=np.uint16)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        seeds = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
        for k in range(VALUES):
            least = np.minimum.reduceat((token ^ seeds[k]) * (seeds[VALUES + k] | np.uint64(1)), bounds[some])
            found[some, k] = mix(least) >> np.uint64(48)
    return found


def chunk_keys(signature: np.ndarray, distance: int) -> np.ndarray:
    """Keys of each signature: one for each chunk and each of its numbers, which is left out.

    With ``distance`` differences in all, one of (distance + 1) / 2 chunks has at most one.
    """
    chunks = np.array_split(np.arange(VALUES), max(1, -(-(distance + 1) // 2)))
    spread = mix(signature.astype(np.uint64) + (np.arange(VALUES, dtype=np.uint64) << np.uint64(16)))
    keys = np.empty_like(spread)
    for chunk in chunks:
        keys[:, chunk] = spread[:, chunk].sum(axis=1, keepdims=True) - spread[:, chunk]
    return mix(keys + np.arange(VALUES, dtype=np.uint64)).view(np.int64)


def _differences(a: str, b: str) -> Column:
    """Numbers in which two packed signatures differ; four are packed into each long."""

    def different(x: Column, y: Column) -> Column:
        both = x.bitwiseXOR(y)
        return sum(((F.shiftright(both, shift).bitwiseAND(F.lit(0xFFFF))) != 0).cast("int") for shift in (0, 16, 32, 48))

    return F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, n: total + n)


def _within(distance: int):
    """Compares each two of a block's signatures."""

    def similar(packed: list[np.ndarray]) -> np.ndarray:
        rows = np.stack(packed).view(np.uint16)
        different = np.zeros((len(rows), len(rows)), dtype=np.int16)
        for k in range(VALUES):
            different += rows[:, None, k] != rows[None, :, k]
        return different <= distance

    return similar


def close_signatures(signed: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets whose signatures differ in ``distance`` numbers at most.

    ``signed`` has ``set``, each once, and its packed ``signature``.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("signature").flatten().to_numpy().view(np.uint16).reshape(-1, VALUES)
            yield pa.record_batch({"key": pa.array(chunk_keys(rows, distance).reshape(-1)), "set": pa.array(np.repeat(batch.column("set").to_numpy(), VALUES))})

    rows = signed.mapInArrow(keys, "key bigint, set bigint").repartition("key")
    shared = rows.groupBy("key").agg(F.min("set").alias("hub"), F.max("set").alias("last"), F.count(F.lit(1)).alias("members")).where("hub <> last").drop("last")
    several = stored(rows.join(shared, "key"))

    first, second = (signed.select(F.col("set").alias(name), F.col("signature").alias(f"signature_{name}")) for name in "ab")
    pairs = several.where("set <> hub").select(F.col("set").alias("a"), F.col("hub").alias("b")).distinct()
    near = stored(pairs.join(first, "a").join(second, "b").where(_differences("signature_a", "signature_b") <= distance).select("a", "b"))

    grouped = several.where("members > 2").join(components(near).withColumnRenamed("node", "set"), "set", "left").select("key", "set", F.coalesce("component", "set").alias("component"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    open_groups = grouped.join(apart, "key").join(signed, "set").select(F.col("key").alias("part"), "set", "component", F.col("signature").alias("values"))
    return near.union(linked(open_groups, _within(distance), known="component"))


def confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the links ``a``, ``b`` whose sets have ``percent`` of their union in common."""
    first, second = (sets.select(F.col("set").alias(name), F.col("values").alias(f"values_{name}")) for name in "ab")
    both, sizes = F.size(F.array_intersect("values_a", "values_b")).cast("bigint"), F.size("values_a").cast("bigint") + F.size("values_b")
    return links.join(first, "a").join(second, "b").where((100 + percent) * both >= percent * sizes).select("a", "b")


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of distinct n-grams of lower-cased words
    have ``percent`` or more of their union in common; ``component_id`` is the
    smallest ``doc_id`` in reach, the document's own included, and ``kept`` says
    whether it is that document. One with fewer than n words has its whole sequence
    as its only n-gram; one without words, or with a NULL text, is linked with
    nothing. Repeated rows are returned as often as they occur. Rows with a NULL
    ``doc_id`` link others like any row and are kept only where no row of their
    group has an id. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                token, bounds = shingles(data, offsets, n)
                packed = signatures(token, bounds).view(np.int64)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "size": pa.array(np.diff(bounds)), "set": pa.array(set_ids(token, bounds)), "signature": list_column(packed.reshape(-1), np.arange(len(bounds)) * packed.shape[1])})

    known = stored(texts.mapInArrow(sign, "doc_id bigint, size bigint, set bigint, signature array<bigint>"))
    filled = known.where("size > 0")
    copies = filled.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    links = stored(close_signatures(stored(filled.select("set", "signature").dropDuplicates(["set"])), largest_distance(percent)))
    parts = components(links).select(F.col("node").alias("set"), F.col("component").alias("part"))
    chosen, nameless = rows_of(copies.join(parts, "set"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(chosen(batch), "text"):
                token, bounds = shingles(data, offsets, n)
                yield pa.record_batch({"set": pa.array(set_ids(token, bounds)), "values": list_column(token.view(np.int64), bounds)})

    sets = texts.mapInArrow(whole, "set bigint, values array<bigint>")
    sets = stored((sets.dropDuplicates(["set"]) if nameless else sets).join(parts, "set"))
    sure = stored(confirmed(links, sets, percent))
    joined = sets.join(components(sure).withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    found = with_components(known, copies, sure.union(linked(joined, jaccard(percent), known="component")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 80 percent of common four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), n=4)
