"""Merkle manifest of a table: one hash for the whole, and for each row a proof that it is part of it.

Rows become leaves, in one tree per group; the groups' roots are the leaves of
one more tree. Two neighbouring nodes have a common parent; a node left over at
the end of a level has a parent of its own.

A node is labelled with its level and the interval of leaf ranks that it covers.
So a node's ancestors are those whose intervals contain its own, and its sibling
covers what the parent's interval has beyond it. Levels are worked off in bands
of ``BAND``: a band brings together at most ``2 ** BAND`` nodes under one key,
however large a group is, and what nodes have in common above their band is
attached to them once for all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratefold.llm.tables import read, stored

BAND = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<level:int,before:boolean,hash:string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Hash of a row's values. Each is written with its length, so no two rows give the same text; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``low``, the rank of each leaf in its ``tree`` from 0, and ``height``, the number of levels above the tree's leaves.

    Rows are sorted by ranges. A task numbers its own, and what other tasks hold of a
    tree is added from their counts, so no task needs to hold a whole tree.
    """
    placed = stored(leaves.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id())).withColumn("task", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    shifts = counts.select("tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.ceil(F.log2(F.sum("n").over(tree))).cast("int").alias("height"))
    return placed.join(shifts, ["tree", "task"]).withColumn("low", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _parents(children: Column) -> Column:
    """The nodes above a sorted array of neighbours, each covering the intervals of its one or two children."""

    def parent(i: Column) -> Column:
        first, second = F.get(children, 2 * i), F.get(children, 2 * i + 1)
        joined = digest(first["hash"], F.coalesce(second["hash"], F.lit("")))
        return F.struct(first["low"].alias("low"), F.coalesce(second["high"], first["high"]).alias("high"), joined.alias("hash"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(children) - 1) / 2).cast("int")), parent)


def build(leaves: DataFrame) -> list[DataFrame]:
    """All nodes, in one table for each band of levels: ``tree``, ``height``, ``level``, ``low``, ``high`` and ``hash``.

    A band's highest level is the lowest of the next one.
    """
    bands, members = [], leaves.select("tree", "height", "low", F.col("low").alias("high"), "hash")
    top = leaves.agg(F.max("height")).first()[0] or 0
    for base in range(0, max(top, 1), BAND):
        blocks = members.groupBy("tree", "height", F.shiftright("low", base + BAND).alias("block")).agg(F.array_sort(F.collect_list(F.struct("low", "high", "hash"))).alias("level_0"))
        for k in range(1, BAND + 1):
            below = F.col(f"level_{k - 1}")
            blocks = blocks.withColumn(f"level_{k}", F.when(F.col("height") >= base + k, _parents(below)))
        nodes = F.array(*[F.struct(F.lit(base + k).alias("level"), F.col(f"level_{k}").alias("nodes")) for k in range(BAND + 1)])
        levels = blocks.select("tree", "height", F.explode(nodes).alias("level")).select("tree", "height", "level.level", F.explode("level.nodes").alias("node"))
        bands.append(stored(levels.select("tree", "height", "level", "node.*")))
        members = bands[-1].where((F.col("level") == base + BAND) & (F.col("height") > base + BAND)).drop("level")
    return bands


def roots(bands: list[DataFrame]) -> DataFrame:
    """``tree``, ``height`` and ``hash`` of each tree's root."""
    found = [nodes.where(f"level = height and height {'>' if k else '>='} {k * BAND}") for k, nodes in enumerate(bands)]
    return reduce(DataFrame.union, found).select("tree", "height", "hash")


def _siblings(nodes: DataFrame) -> DataFrame:
    """Each node below a root, and its ``sibling``: the node that covers the rest of their parent's interval, if any.

    The parent's interval begins at ``start``; what it has beyond the node's own
    begins there too, or right after the node.
    """
    start, width = F.expr("shiftleft(shiftright(low, level + 1), level + 1)"), F.expr("shiftleft(1L, level + 1)")
    below = nodes.where("level < height")
    rest = F.when(start < F.col("low"), start).when(F.col("high") + 1 < start + width, F.col("high") + 1)
    own = below.select("tree", "level", "low", "high", rest.alias("rest"))
    others = below.select("tree", "level", F.col("low").alias("rest"), "hash")
    sibling = F.struct("level", (F.col("rest") < F.col("low")).alias("before"), "hash").alias("sibling")
    return own.join(others, ["tree", "level", "rest"], "left").select("tree", "level", "low", "high", sibling)


def proofs(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the ``siblings`` on the way from each to the last root, nearest first, and the ``roots`` on it.

    ``above`` has for each ``tree``, with its ``height``, the siblings and roots from
    its root on, that root included.
    """
    after = above.limit(0).select("tree", F.lit(0).cast("bigint").alias("block"), "siblings", "roots")
    for k in reversed(range(len(bands))):
        base, nodes = k * BAND, bands[k]
        ends_here = above.where(f"height {'>' if k else '>='} {base} and height <= {base + BAND}")
        after = after.union(ends_here.select("tree", F.lit(0).cast("bigint"), "siblings", "roots"))
        members = nodes.where(f"level = {base} and height > {base}") if k else leaves.withColumn("high", F.col("low"))
        levels = F.explode(F.sequence(F.lit(base), F.least("height", F.lit(base + BAND)) - 1)).alias("level")
        steps = members.where(f"height > {base}").select("tree", "low", "high", levels)
        around = _siblings(nodes.where(f"level < {base + BAND}")).withColumnsRenamed({"low": "from", "high": "to"})
        bucket = F.expr("shiftright(low, level)") == F.expr("shiftright(from, ancestor_level)")
        ancestors = around.withColumnsRenamed({"tree": "ancestor_tree", "level": "ancestor_level"})
        found = steps.join(ancestors, (F.col("tree") == F.col("ancestor_tree")) & (F.col("level") == F.col("ancestor_level")) & bucket & (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to")))
        own = found.groupBy("tree", "low").agg(F.array_sort(F.collect_list("sibling")).alias("own"))
        placed = members.withColumn("block", F.shiftright("low", base + BAND)).join(own, ["tree", "low"], "left")
        path = F.concat(F.coalesce("own", F.array().cast(_SIBLINGS)), "siblings")
        after = placed.join(after, ["tree", "block"]).withColumn("siblings", path)
        if k:
            after = after.select("tree", F.shiftright("low", base).alias("block"), "siblings", "roots")
    return after.select(*leaves.columns, "siblings", "roots")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    step = lambda own, s: F.when(s["hash"].isNull(), digest(own)).when(s["before"], digest(s["hash"], own)).otherwise(digest(own, s["hash"]))
    return F.aggregate(siblings, leaf, step)


def manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """``leaves`` (with their ``hash``) and the ``siblings`` and ``roots`` that prove each: its group's root and the table's.

    Groups are ordered by their bytes, NULL first, and a group's leaves by ``key``, NULL
    first; those with equal keys by hash. Equal rows are leaves of their own. An
    empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # '-' sorts before '='
    placed = stored(ranked(stored(leaves.withColumn("tree", tree)), key, "hash"))
    bands = build(placed)
    groups = stored(ranked(roots(bands).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("height").alias("levels"), "hash"), "name"))
    top = build(groups)
    whole = roots(top).select("tree", "height", F.array().cast(_SIBLINGS).alias("siblings"), F.array("hash").alias("roots"))
    above = stored(proofs(groups, top, whole).select(F.col("name").alias("tree"), F.col("levels").alias("height"), "siblings", F.concat(F.array("hash"), "roots").alias("roots")))
    return proofs(placed, bands, above).drop("tree", "low", "height")


def documents_proved(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of ``documents`` and a test of it: where 7 divides the id's CRC-32, the row to verify has another ``n_chars``."""
    values = {name: F.col(name) for name in COLUMNS}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    other = row_digest(*(values | {"n_chars": F.col("n_chars") + 1}).values())
    leaves = read(spark, folder, "documents").select("doc_id", "lang", row_digest(*values.values()).alias("hash"), F.when(tampered, other).alias("other"))
    proved = manifest(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("other", "hash"), F.col("siblings")))
    siblings = F.array_join(F.transform("siblings", lambda s: s["hash"]), "")
    subroot, root = F.get("roots", F.lit(0)), F.get("roots", F.lit(1))
    return proved.select("doc_id", F.col("hash").alias("leaf"), subroot.alias("subroot"), root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
