"""Token-id files: all documents' ids in id order, in canonical Huffman codes.

Layout of a file set, a folder of Parquet tables:

* ``codes``: ``id``, ``length``. Code lengths are at most ``MAX_LENGTH`` bits.
  The codes follow from them: shorter first, then smaller id, counting up.
* ``blocks``: one row per block of about 2 MB of text. Ordered by ``start``, the
  number of ids in all blocks before, they hold the documents by ascending
  ``doc_id``. ``n`` is the block's number of ids, ``doc_ids`` and ``n_tokens``
  list its documents, ``bits`` has its codes, first bit highest, and
  ``checkpoints`` the bit offset of every ``STRIDE``-th id, as unsigned 32-bit
  integers.

A block needs nothing but the code lengths to be read. Reading looks codes up
in a table and follows all of a block's checkpoints at the same time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.arrays import text_slices
from ratefold.llm.encoding import definition, id_bytes, library_encoder, tokenizer_path, with_end
from ratefold.llm.tables import read, scratch, stored

MAX_LENGTH = 18
STRIDE = 64

_LISTS = "doc_ids array<bigint>, n_tokens array<bigint>"


def code_lengths(counts: np.ndarray, longest: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    weights, merged, leaves = counts[order].astype(np.float64), np.empty(0), []
    for _ in range(longest):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        ranks = np.argsort(both, kind="stable")
        leaves.append(ranks < n)
        merged = both[ranks]
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


def canonical(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, lengths and codes in code order."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order], lengths[order]
    top = int(lengths.max()) if len(lengths) else 0
    room = np.int64(1) << (top - lengths)  # codes of full length that start with this code
    return ids, lengths, (np.cumsum(room) - room) >> (top - lengths)


class Code:
    """Encodes and decodes arrays of ids by a table of code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths, self.codes = canonical(np.asarray(ids, dtype=np.int64), np.asarray(lengths, dtype=np.int64))
        self.top = int(self.lengths.max()) if len(self.ids) else 1
        self.row = np.zeros(int(self.ids.max()) + 1 if len(self.ids) else 1, dtype=np.int64)
        self.row[self.ids] = np.arange(len(self.ids))
        room = 1 << (self.top - self.lengths)
        spare = (1 << self.top) - int(room.sum())
        self.symbol = np.concatenate([np.repeat(self.ids, room), np.zeros(spare, dtype=np.int64)]).astype(np.int32)
        self.step = np.concatenate([np.repeat(self.lengths, room), np.ones(spare, dtype=np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every STRIDE-th id."""
        if not len(ids):
            return b"", np.empty(0, dtype=np.int64)
        row = self.row[ids]
        length = self.lengths[row]
        end = np.cumsum(length)
        at = end - length
        value = self.codes[row].astype(np.uint64) << (64 - (at & 31) - length).astype(np.uint64)
        word = at >> 5  # every 32-bit word has a code that starts in it, as codes are shorter
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(len(first) + 1, dtype=np.uint64)
        words[:-1] = np.add.reduceat(value >> np.uint64(32), first)
        words[1:] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes()[: (int(end[-1]) + 7) // 8], at[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a block."""
        raw = np.frombuffer(bits + bytes(STRIDE * self.top // 8 + 8), dtype=np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, mask = checkpoints.astype(np.int64), (1 << self.top) - 1
        out = np.empty((STRIDE, len(at)), dtype=np.int32)
        for k in range(STRIDE):
            code = (window[at >> 3] >> (32 - self.top - (at & 7)).astype(np.uint32)) & np.uint32(mask)
            out[k] = self.symbol[code]
            at = at + self.step[code]
        return out.T.reshape(-1)[:n]


def encode_in_order(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenised blocks in ascending ``doc_id`` order; each task also counts its ids in one last row."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        seen, before = np.zeros(0, dtype=np.int64), 0
        schema = pa.schema({"part": pa.int32(), "before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "ids": pa.binary(), "counts": pa.binary()})
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, bounds = with_end(*encoder(data, offsets), end_id)
                counts = np.bincount(ids, minlength=len(seen))
                counts[: len(seen)] += seen
                seen = counts
                row = {"part": part, "before": before, "doc_ids": rows.column("doc_id").to_pylist(), "n_tokens": np.diff(bounds), "ids": ids.astype("<u2" if ids.max() < 65536 else "<u4").tobytes(), "counts": None}
                yield pa.RecordBatch.from_pylist([row], schema)
                before += len(ids)
        if before:
            yield pa.RecordBatch.from_pylist([{"part": part, "before": before, "counts": seen.astype("<i8").tobytes()}], schema)

    ordered = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(blocks, f"part int, before bigint, {_LISTS}, ids binary, counts binary")


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for counts in batch.column(0).drop_null().to_pylist():
            own = np.frombuffer(counts, dtype="<i8")
            if len(own) > len(total):
                total = np.concatenate([total, np.zeros(len(own) - len(total), dtype=np.int64)])
            total[: len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.record_batch({"id": pa.array(ids), "n": pa.array(total[ids])})


def write_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH) -> None:
    """Encode every text and write the ids, each document's followed by ``end_id``, as a file set at ``path``.

    ``tokenizer`` is the JSON definition of a tokenizer of the tokenizers
    library. A NULL text counts as empty, a document without text has only its
    end id, and rows that share a ``doc_id`` are separate documents next to
    each other. Other columns are ignored. The driver gets two things only: the
    count of each id in the vocabulary, and the length of each part.
    """
    spark = documents.sparkSession
    encoded = stored(encode_in_order(documents, tokenizer, end_id))
    found = encoded.select("counts").mapInArrow(_sum_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect()
    ids = np.array([r[0] for r in found], dtype=np.int64)
    lengths = code_lengths(np.array([r[1] for r in found], dtype=np.int64), max_length)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths, strict=True)], "id bigint, length int").coalesce(1).write.parquet(f"{path}/codes")

    parts = dict(encoded.where("doc_ids is null").select("part", "before").collect())
    start, starts = 0, {}
    for part in sorted(parts):
        starts[part] = start
        start += parts[part]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = sum(row["n_tokens"])
                values = np.frombuffer(row["ids"], dtype="<u2" if len(row["ids"]) == 2 * tokens else "<u4").astype(np.int64)
                bits, checkpoints = code.encode(values)
                out = {"start": [starts[row["part"]] + row["before"]], "n": [tokens], "doc_ids": [row["doc_ids"]], "n_tokens": [row["n_tokens"]], "checkpoints": [checkpoints.astype("<u4").tobytes()], "bits": [bits]}
                yield pa.record_batch(out, schema=coded)

    coded = pa.schema({"start": pa.int64(), "n": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "checkpoints": pa.binary(), "bits": pa.binary()})
    blocks = encoded.where("doc_ids is not null").drop("counts").mapInArrow(compress, f"start bigint, n bigint, {_LISTS}, checkpoints binary, bits binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers)."""
    return _decoded(spark, path, "doc_id bigint, start bigint, n_tokens bigint, ids binary", lambda raw: raw, pa.binary())


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set with a CRC-32 of their decoded ids in place of the ids themselves."""
    return _decoded(spark, path, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", zlib.crc32, pa.int64())


def _decoded(spark: SparkSession, path: str, schema: str, of, kind: pa.DataType) -> DataFrame:
    table = np.array(spark.read.parquet(f"{path}/codes").collect(), dtype=np.int64).reshape(-1, 2)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(table[:, 0], table[:, 1])
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(id_bytes(code.decode(row["bits"], np.frombuffer(row["checkpoints"], dtype="<u4"), row["n"])))
                n = np.array(row["n_tokens"], dtype=np.int64)
                ends = np.cumsum(n)
                values = [of(raw[4 * a : 4 * b]) for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - n), pa.array(n), pa.array([bytes(v) for v in values] if kind == pa.binary() else values, kind)], names=[f.split()[0] for f in schema.split(", ")])

    return spark.read.parquet(f"{path}/blocks").select("start", "n", "doc_ids", "n_tokens", "checkpoints", "bits").mapInArrow(expand, schema)


def documents_as_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of ``documents`` as a file set, then report each document as read back from it."""
    path = scratch(spark)
    write_ids(read(spark, folder, "documents"), path, definition(tokenizer_path("word_bpe_49k.json")), end_id=1)
    return id_checksums(spark, path)
