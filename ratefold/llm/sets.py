"""Documents as sets of word n-grams: building them, comparing groups of them, and naming what hangs together."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm.arrays import LOWER, mix, owners, segment_hashes, words
from ratefold.llm.components import components

#: Sets, and values in them, that one block of a comparison holds.
BLOCK_SETS = 256
BLOCK_VALUES = 1_000_000
#: Size of the map of document ids by which a second reading skips texts; a prime number of bits.
MAP_BITS = 16_777_213


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of lower-cased words of each text, ascending, and the offsets of the texts.

    A text of fewer than n words has one, its whole sequence; one without words has none.
    """
    folded = LOWER[data]
    starts, ends, bounds = words(folded, offsets)
    word, owner, count = segment_hashes(folded, starts, ends), owners(bounds), np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(len(word))
    opens = (left >= n) | (np.arange(len(word)) == np.repeat(bounds[:-1], count))
    at = np.flatnonzero(opens)
    token, length = np.zeros(len(at), dtype=np.uint64), np.minimum(left[at], n)
    for k in range(n):
        more = length > k
        token[more] = mix(token[more] + word[at[more] + k] + np.uint64(k))
    owner = owner[at]
    order = np.lexsort((token, owner))
    token, owner = token[order], owner[order]
    new = np.ones(len(token), dtype=bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    return token[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def set_ids(token: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set of n-grams."""
    running = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(token ^ np.uint64(0x51ED270B9F3A7C11)))])
    return mix(running[bounds[1:]] - running[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def in_map(ids: DataFrame) -> tuple[Callable[[pa.Array], np.ndarray], bool]:
    """Says for a column of ids which are in the ``doc_id`` of ``ids``; true for all of these and few others.

    It holds a map of ``MAP_BITS`` bits, whatever the number of ids. The second result
    says whether a NULL is among them; it is then true for every NULL.
    """
    bit = ids.select((F.pmod(F.col("doc_id"), F.lit(MAP_BITS)) + 1).alias("bit"))
    pieces = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    wanted = ids.sparkSession.sparkContext.broadcast({r.bucket: bytes(r.bits) for r in pieces if r.bucket is not None})
    nameless = any(r.bucket is None for r in pieces)

    def among(column: pa.Array) -> np.ndarray:
        place = column.fill_null(0).to_numpy() % MAP_BITS
        bits, found = wanted.value, np.zeros(len(place), dtype=bool)
        bucket = place // 32768 + 1
        for number in np.unique(bucket).tolist():
            if number in bits:
                own = bucket == number
                at = place[own] % 32768
                found[own] = (np.frombuffer(bits[number], dtype=np.uint8)[at >> 3] >> (at & 7)) & 1 == 1
        return np.where(column.is_null().to_numpy(zero_copy_only=False), nameless, found)

    return among, nameless


def rows_of(ids: DataFrame) -> tuple[Callable[[pa.RecordBatch], pa.RecordBatch], bool]:
    """A filter for batches that keeps all rows whose ``doc_id`` is in ``ids``, and few others; see ``in_map``."""
    among, nameless = in_map(ids)
    return lambda batch: batch.filter(pa.array(among(batch.column("doc_id")))), nameless


def jaccard(percent: int) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Compares each two of a block's sets; true where they have ``percent`` of their union in common."""

    def similar(sets: list[np.ndarray]) -> np.ndarray:
        sizes, n = np.array([len(s) for s in sets]), len(sets)
        owner = np.repeat(np.arange(n), sizes)
        _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = count[code] > 1
        new = np.cumsum(count > 1) - 1
        code, owner, width = new[code[several]], owner[several], int((count > 1).sum())
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        both = np.zeros((n, n))
        for start in range(0, width, 4096):
            a, b = np.searchsorted(code, (start, start + 4096))
            has = np.zeros((n, min(4096, width - start)), dtype=np.float32)
            has[owner[a:b], code[a:b] - start] = 1
            both += has @ has.T
        return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)

    return similar


def _roots(similar: np.ndarray) -> np.ndarray:
    """For each member of a block, the first one that similar pairs connect it with."""
    root = np.full(len(similar), -1)
    for first in range(len(similar)):
        frontier = np.array([first]) if root[first] < 0 else np.empty(0, dtype=np.int64)
        while len(frontier):
            root[frontier] = first
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & (root < 0))
    return root


def linked(sets: DataFrame, similar: Callable[[list[np.ndarray]], np.ndarray], known: str = "set") -> DataFrame:
    """Links ``a``, ``b`` of sets in the same ``part`` that similar pairs connect.

    ``sets`` has ``part``, ``set`` and ``values``. Sets with an equal ``known`` column are
    connected already and get no links. A large part is cut into blocks, and
    tasks compare each two of them. Where the largest group of connected sets fills several
    blocks, these are compared with all others but not with each other, so a part that is
    mostly settled costs little more than its size. What comes out says which sets hang
    together, not each pair: a block connects its own members, and two blocks only what
    neither connects alone.
    """
    sets = sets.withColumn("known", F.col(known))

    def blocks(members: Column, values: Column) -> Column:
        return F.greatest(F.ceil(members / BLOCK_SETS), F.ceil(values / BLOCK_VALUES))

    groups = sets.groupBy("part", "known").agg(F.count(F.lit(1)).alias("members"), F.sum(F.size("values")).alias("values"))
    sizes = groups.groupBy("part").agg(F.max(F.struct("members", "values", "known")).alias("main"), F.sum("members").alias("members"), F.sum("values").alias("values"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    settled = blocks(F.col("main.members"), F.col("main.values"))
    sizes = sizes.select("part", F.col("main.known").alias("main"), F.when(settled > 1, settled).otherwise(0).alias("settled"), F.when(settled > 1, blocks(F.col("members") - F.col("main.members"), F.col("values") - F.col("main.values"))).otherwise(blocks(F.col("members"), F.col("values"))).alias("open"))

    inside = (F.col("settled") > 0) & (F.col("known") == F.col("main"))
    own = F.when(inside, F.col("open") + F.pmod(F.xxhash64("set"), F.col("settled"))).otherwise(F.pmod(F.xxhash64("set"), F.col("open")))
    last = F.when(inside, F.col("open")).otherwise(F.col("open") + F.col("settled")) - 1
    dealt = sets.join(sizes, "part").select("part", "set", "known", "values", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("other"))
    dealt = dealt.select("part", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") > F.col("other")).alias("second"), "set", "known", "values")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, joined, second, members = None, [], [], [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                name, group, block = np.array(ids), np.array(joined), np.array(second)
                before, both = group[:, None] == group[None, :], similar(members)
                root = _roots(before | both)
                alone = _roots(before | (both & (block[:, None] == block[None, :]))) if key[1] != key[2] else _roots(before)
                new = np.flatnonzero((alone == np.arange(len(ids))) & (root != alone))
                yield pa.record_batch({"a": pa.array(name[root[new]]), "b": pa.array(name[new])})

        for batch in batches:
            values, bounds = batch.column("values").flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.column("values").value_lengths().to_numpy())])
            keys = zip(*(batch.column(c).to_pylist() for c in ("part", "x", "y")), strict=True)
            for k, (new, set_id, group, side) in enumerate(zip(keys, *(batch.column(c).to_pylist() for c in ("set", "known", "second")), strict=True)):
                if new != key:
                    yield from links()
                    key, ids, joined, second, members = new, [], [], [], []
                ids.append(set_id)
                joined.append(group)
                second.append(side)
                members.append(values[bounds[k] : bounds[k + 1]].copy())
        yield from links()

    return dealt.repartition("part", "x", "y").sortWithinPartitions("part", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def with_components(known: DataFrame, copies: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``known``, which has ``doc_id``, ``size`` and ``set``.

    ``copies`` has the smallest ``doc_id`` of each set that is not empty, ``links`` the
    pairs of sets that belong together.
    """
    together = components(links).select(F.col("node").alias("set"), "component")
    smallest = copies.join(together, "set", "left").withColumn("component", F.coalesce("component", "set"))
    named = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = smallest.join(named, "component").select("set", "component_id")
    rows = known.select("doc_id", "size", F.when(F.col("size") > 0, F.col("set")).alias("set"))
    return rows.join(by_set, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
