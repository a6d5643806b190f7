"""Jaccard join of documents on word n-grams, by prefixes under several global token orders.

If all n-grams are put in one global order, two sets with a Jaccard similarity
of t or more share an n-gram among the first (1 - t) of each; that holds for any
order. Here an order first sorts n-grams into hashed classes and, within a class,
by how many documents have them, rarest first. Most documents then find only
n-grams of their own in their prefix and are done after the first order.

The rest are grouped by shared prefix n-grams, and each further order splits
these groups: a pair remains only while it is together under every order.
What remains in one group is compared exactly. Groups are never turned into
pairs of rows. Large ones are compared block against block, and a task reports
which documents hang together, not each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.arrays import mix, owners, text_slices, totals
from ratefold.llm.components import components
from ratefold.llm.sets import in_map, jaccard, linked, list_column, rows_of, set_ids, shingles, with_components
from ratefold.llm.tables import read, release, stored

ORDERS = 3


class Prefixes:
    """Prefix candidates for similarities of at least ``percent`` under numbered orders.

    A class holds up to ``slack`` times as much of a set as its prefix; whole
    classes are taken until the prefix is covered, as ranks within a class need
    counts. The more n-grams documents share by chance, the more slack it takes
    for a prefix to fill with rare ones.
    """

    def __init__(self, percent: int, slack: float):
        self.percent = percent
        self.shift = 64 - max(1, int(math.log2(100 / (slack * max(1, 100 - percent)))))

    def prefix(self, size: np.ndarray) -> np.ndarray:
        return size - -(-self.percent * size // 100) + 1

    def columns(self, token: np.ndarray, bounds: np.ndarray, order: int) -> dict[str, pa.Array]:
        """``prefix`` (its length), ``tokens`` and ``ends``, the number of the set's tokens up to each class."""
        size, owner = np.diff(bounds), owners(bounds)
        if order:
            token = mix(token ^ mix(np.full(1, order, dtype=np.uint64)))
            token = token[np.lexsort((token, owner))]
        kind = (token >> np.uint64(self.shift)).astype(np.int64)
        classes, prefix = 1 << (64 - self.shift), self.prefix(size)
        ends = np.zeros((len(size), classes + 1), dtype=np.int64)
        ends[:, 1:] = np.cumsum(np.bincount(owner * classes + kind, minlength=len(size) * classes).reshape(-1, classes), axis=1)
        last = np.zeros(len(size), dtype=np.int64)
        some = size > 0
        last[some] = kind[bounds[:-1][some] + prefix[some] - 1]
        keep = kind <= last[owner]
        rows = np.arange(0, ends.size + 1, classes + 1)
        return {"prefix": pa.array(prefix), "tokens": list_column(token[keep].view(np.int64), np.concatenate([[0], np.cumsum(totals(keep, bounds))])), "ends": list_column(ends.reshape(-1), rows)}

    def edges(self, sets: DataFrame) -> DataFrame:
        """Links ``a``, ``b`` that join all sets of a ``part`` which share a prefix token."""
        # Both uses of the rows need the same conditions, or Spark shuffles them once for each.
        rows = sets.where("set is not null").select("part", "set", F.explode("tokens").alias("token")).repartition("part", "token")
        shared = rows.groupBy("part", "token").agg(F.count(F.lit(1)).alias("sets"), F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high").drop("low", "high")
        several = rows.join(shared, ["part", "token"]).distinct()
        kind = F.shiftrightunsigned("token", self.shift).cast("int")
        sizes = sets.select("set", "prefix", "ends").dropDuplicates(["set"])
        placed = several.join(sizes, "set").select("part", "set", "token", "sets", "prefix", kind.alias("kind"), F.get("ends", kind).alias("before"), (F.get("ends", kind + 1) - F.get("ends", kind)).alias("own"))
        ranked = placed.selectExpr("part", "set", "token", "prefix", "before + own - count(1) over (partition by set, kind) + row_number() over (partition by set, kind order by sets, token) as place")
        kept = stored(ranked.where("place <= prefix").select("part", "set", "token"))
        hubs = kept.groupBy("part", "token").agg(F.min("set").alias("hub"), F.max("set").alias("high")).where("hub <> high").drop("high")
        return kept.join(hubs, ["part", "token"]).where("set <> hub").select(F.col("set").alias("a"), F.col("hub").alias("b")).distinct()


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80, slack: float = 1.25) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of distinct n-grams of lower-cased
    words have a Jaccard similarity of ``percent`` or more. ``component_id`` is the
    smallest ``doc_id`` that a document reaches by links, its own included. A
    document with fewer than n words has its whole sequence as its only n-gram. One
    without words, or with a NULL text, has none and is linked with nothing.
    Repeated rows are returned as often as they occur; other columns are ignored.
    Rows with a NULL ``doc_id`` link others like any row; a group of only such rows
    has a NULL ``component_id``. ``slack`` changes the work, not the result; see ``Prefixes``.
    """
    spark, prefixes = documents.sparkSession, Prefixes(percent, slack)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                token, bounds = shingles(data, offsets, n)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "size": pa.array(np.diff(bounds)), "part": pa.array(np.zeros(len(bounds) - 1, dtype=np.int64)), "set": pa.array(set_ids(token, bounds))} | prefixes.columns(token, bounds, 0))

    lists = "prefix bigint, tokens array<bigint>, ends array<bigint>"
    # The first order's only part is a stored column: Spark would drop a constant from the keys and shuffle again.
    listed = stored(texts.mapInArrow(first, f"doc_id bigint, size bigint, part bigint, set bigint, {lists}"))
    parts = components(prefixes.edges(listed.where("size > 0")))
    known = stored(listed.select("doc_id", "size", "set"))
    release(listed)

    copies = known.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    chosen, nameless = rows_of(copies.join(parts.select(F.col("node").alias("set")), "set"))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(chosen(batch), "text"):
                token, bounds = shingles(data, offsets, n)
                columns = {"set": pa.array(set_ids(token, bounds)), "values": list_column(token.view(np.int64), bounds)}
                for order in range(1, ORDERS):
                    columns |= {f"{name}_{order}": column for name, column in prefixes.columns(token, bounds, order).items()}
                yield pa.record_batch(columns)

    orders = "".join(f", prefix_{k} bigint, tokens_{k} array<bigint>, ends_{k} array<bigint>" for k in range(1, ORDERS))
    read_again = texts.mapInArrow(again, f"set bigint, values array<bigint>{orders}")
    sets = stored(read_again.dropDuplicates(["set"]) if nameless else read_again)
    for order in range(1, ORDERS):
        lists = [F.col(f"{name}_{order}").alias(name) for name in ("prefix", "tokens", "ends")]
        parts = components(prefixes.edges(sets.select("set", *lists).join(parts.select(F.col("node").alias("set"), F.col("component").alias("part")), "set")))

    grouped = sets.join(parts.select(F.col("node").alias("set"), F.col("component").alias("part")), "set")
    return with_components(known, copies, linked(grouped, jaccard(percent)))


def one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group of similar ones, with all its columns; others unchanged.

    Only texts that may have to go are shuffled to find those that do; the others stay where they are read.
    """
    found = similar_documents(documents, n, percent)
    extra = stored(found.where("component_id <> doc_id").select("doc_id").distinct())
    among, _ = in_map(extra)

    @F.arrow_udf("boolean")
    def may_go(ids: pa.Array) -> pa.Array:
        return pa.array(among(ids))

    marked = documents.withColumn("may_go", may_go(F.col("doc_id").cast("bigint")))
    extra = extra.select(F.col("doc_id").alias("extra_id")).hint("shuffle_hash")
    rest = marked.where("may_go")
    rest = rest.join(extra, rest["doc_id"].cast("bigint") == extra["extra_id"], "left_anti")
    return marked.where("not may_go").union(rest).drop("may_go")


def documents_by_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by 90 percent of common three-word shingles."""
    return similar_documents(read(spark, folder, "documents"), n=3, percent=90, slack=2.5)
