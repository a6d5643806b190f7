"""Packing tokenised documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths alone, which has as many
entries as a sequence has places, whatever the size of the corpus:

1. enumerate the patterns of two or three lengths that fill a sequence exactly;
2. fit how often each is used to the histogram, by non-negative least squares;
3. round these repeat counts to whole sequences that the histogram can supply;
4. pack what is left best-fit, longest pieces first, again by length and count.

The plan says which ranks among the pieces of one length go to which sequences.
Each piece then finds its own place from its length and rank, in parallel.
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
from ratefold.llm.encoding import binaries, definition, library_encoder, tokenizer_path, with_end
from ratefold.llm.tables import read, stored

SEQUENCE_LENGTH = 2048

#: A length's ranks lie above this many bits below the length itself in a slot's key.
_RANK_BITS = 46


def patterns(histogram: np.ndarray) -> np.ndarray:
    """Ascending pairs and triples of present lengths that sum to the capacity; a pair's first entry is 0."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    first, second = np.meshgrid(np.append(0, present), present, indexing="ij")
    third = capacity - first - second
    fits = (first <= second) & (second <= third)
    fits[fits] = histogram[third[fits]] > 0
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(histogram: np.ndarray, found: np.ndarray, rounds: int = 120) -> np.ndarray:
    """How often to use each pattern so that together they match the histogram (least squares, none negative).

    Multiplicative updates keep every count non-negative and lower the error in
    each round. Errors weigh as the tokens they stand for.
    """
    size = len(histogram)
    weight = (np.arange(size) / (size - 1)) ** 2
    repeats = np.full(len(found), histogram.sum() / max(1, 3 * len(found)))
    wanted = (weight * histogram)[found].sum(axis=1)
    for _ in range(rounds):
        covered = sum(np.bincount(found[:, k], repeats, minlength=size) for k in range(3))
        repeats *= wanted / np.maximum((weight * covered)[found].sum(axis=1), 1e-12)
    return repeats


def plan(histogram: np.ndarray) -> np.ndarray:
    """Places for ``histogram[n]`` pieces of each length n; the last length is the capacity.

    One row per slot: length, first rank, pieces per sequence, first sequence,
    offset. The pieces of that length from that rank on, up to the next slot's
    first rank, fill the slot's sequences in turn.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    slots: list[tuple[int, int, int, int, int]] = []
    used, sequences = np.zeros(capacity + 1, dtype=np.int64), 0

    def place(items: list[tuple[int, int]], count: int) -> None:
        nonlocal sequences
        offset = 0
        for length, copies in items:
            slots.append((length, int(used[length]), copies, sequences, offset))
            used[length] += count * copies
            offset += length * copies
        sequences += count

    found = patterns(left)
    if len(found):
        repeats = np.diff(np.rint(np.cumsum(fit_repeats(left, found))), prepend=0).astype(np.int64)
        chosen = np.flatnonzero(repeats > 0)
        for (a, b, c), count in zip(found[chosen].tolist(), repeats[chosen].tolist(), strict=True):
            need = {n: (a, b, c).count(n) for n in (a, b, c) if n}
            count = min(count, *(int(left[n]) // k for n, k in need.items()))
            if count:
                for n, k in need.items():
                    left[n] -= count * k
                place(list(need.items()), count)

    opened: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    has_room = bytearray(capacity + 1)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = has_room.find(1, length)
            items, n = opened[room].pop() if room >= 0 else ([], count)
            if room >= 0 and not opened[room]:
                has_room[room] = 0
            space = room if room >= 0 else capacity
            copies = min(space // length, count)
            filled = min(n, count // copies)
            count -= filled * copies
            for rest, kept, many in ((space - copies * length, [*items, (length, copies)], filled), (space, items, n - filled)):
                if many and (room >= 0 or kept):
                    opened.setdefault(rest, []).append((kept, many))
                    has_room[rest] = 1
    for kinds in opened.values():
        for items, count in kinds:
            place(items, count)
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def tokenised_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` ids, with their rank among the pieces of the same task and length."""
    schema = "part int, doc_id bigint, piece bigint, start bigint, length bigint, rank bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    names = [f.split()[0] for f in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, bounds = with_end(*encoder(data, offsets), end_id)
                total = np.diff(bounds)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (total - (pieces - 1) * capacity)[row]  # the first piece takes what full ones leave
                start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
                length = np.where(piece == 0, short, capacity)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), dtype=np.int64)
                rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
                seen += counts
                raw, edges = memoryview(ids.astype("<u4").tobytes()), np.append(0, np.cumsum(length))
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                columns = [pa.array(np.full(len(row), part, dtype=np.int32)), rows.column("doc_id").take(pa.array(row)), *map(pa.array, (piece, start, length, rank)), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns + [binaries(ids.astype("<u4"), edges)] * keep_ids, names=names)

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(cut, schema)


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH, keep_ids: bool = True) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` ids, in as few as the plan finds.

    A document's ids end with ``end_id``; a NULL or empty text is that id alone.
    Longer documents are cut into full pieces behind a first one that may be
    shorter. One row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and
    with ``keep_ids`` the ``ids``, as little-endian unsigned 32-bit integers.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = stored(tokenised_pieces(documents, tokenizer, end_id, capacity, keep_ids))
    sizes = pieces.groupBy("part", "length").count()
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    slots = spark.sparkContext.broadcast(plan(histogram))  # bounded by the number of patterns
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * keep_ids

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = (table[:, 0] << _RANK_BITS) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1
            _, first, copies, sequence, offset = table[row].T
            places = {"sequence_id": pa.array(sequence + (rank - first) // copies), "offset": pa.array(offset + (rank - first) % copies * length)}
            yield pa.record_batch([places[n] if n in places else batch.column(n) for n in names], names=names)

    before = sizes.selectExpr("part", "length", "sum(count) over (partition by length order by part) - count as before")
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")
    return ranked.mapInArrow(place, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint" + ", ids binary" * keep_ids)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 ids."""
    return pack(read(spark, folder, "documents"), definition(tokenizer_path("byte_bpe_50k.json")), end_id=0, keep_ids=False)
