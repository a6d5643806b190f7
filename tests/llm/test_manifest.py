"""The Merkle manifest against a plain tree of hashes. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ratefold.llm import manifest


def joined(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_hash(*values) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its position in each run on the way up with the run's other nodes."""
    nodes, covered, ways = leaves, [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for run in runs:
            for own in run:
                for leaf in covered[own]:
                    ways[leaf].append((own - run[0], [nodes[k] for k in run if k != own]))
        covered = [[leaf for k in run for leaf in covered[k]] for run in runs]
        nodes = [joined(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], ways


def proved(spark, rows):
    frame = spark.createDataFrame(rows, "id bigint, kind string, text string, tree string, low int, height int").repartition(3)
    leaves = frame.withColumn("hash", manifest.row_digest(F.col("id"), F.col("kind"), F.col("text"))).drop("tree", "low", "height")
    return manifest.manifest(leaves, "kind", "id").withColumn("folded", manifest.folded(F.col("hash"), F.col("siblings"))).collect()


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 1, "": 2, "é": 3, "a": 600}, {"a": 257, "b": 256}, {f"k{k}": k % 3 + 1 for k in range(300)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(k if k else None, kind, None if k == 1 else f"é{k % 50}" * (k % 4), "x", 1, 2) for kind, n in sizes.items() for k in range(n)]
    rows += rows[-1:]  # a repeated row is a leaf of its own
    groups = {}
    for id_, kind, text, *_ in rows:
        groups.setdefault(kind, []).append((id_ is not None, id_ or 0, row_hash(id_, kind, text)))
    kinds = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {kind: plain_tree([leaf for *_, leaf in sorted(groups[kind])]) for kind in kinds}
    root, above = plain_tree([trees[kind][0] for kind in kinds])
    expected = []
    for kind, way_up in zip(kinds, above, strict=True):
        subroot, ways = trees[kind]
        for (*_, leaf), way in zip(sorted(groups[kind]), ways, strict=True):
            expected.append((leaf, [s for _, run in way + way_up for s in run], [subroot, root], root))
    found = [(r.hash, [s.hash for s in r.siblings if s.hash], r.roots, r.folded) for r in proved(spark, rows)]
    assert sorted(found) == sorted(expected)


def test_an_empty_table_has_no_leaves(spark):
    assert proved(spark, []) == []


def test_a_changed_row_is_found(spark, scratch):
    rows = [(k, "s", "en", k if k % 2 else None, f"text {k}", 1.0) for k in range(40)]
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars int, text string, leaf double").write.parquet(f"{scratch}/documents.parquet")
    tampered = {r.doc_id for r in manifest.documents_proved(spark, scratch).collect() if not r.verified}
    marked = {r.id for r in spark.range(40).where("crc32(cast(string(id) as binary)) % 7 = 0 and id % 2 = 1").collect()}
    assert tampered == marked and marked
