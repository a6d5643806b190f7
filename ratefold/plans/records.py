"""Publish the records of JSON feeds from snapshots that passed the volume gate.

The published table has one folder per source. A source's records are replaced as
a whole, and only by a newer valid snapshot, so a feed that starts to deliver
too little keeps its last good records.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratefold.operators.volume import judge, unique_snapshots
from ratefold.schemas import GATE_THRESHOLD, VERDICT_OK
from ratefold.sources import tables

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("source_id", T.LongType()),
    ]
)


def array_elements(body: str) -> list[str]:
    """The text of each element of a JSON array, exactly as it stands there."""
    # Numbers stay text: they are only skipped here, and may be longer than Python converts.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)
    found, at = [], body.index("[") + 1
    while True:
        while body[at] in " \t\r\n,":
            at += 1
        if body[at] == "]":
            return found
        _, end = decoder.raw_decode(body, at)
        found.append(body[at:end])
        at = end


def records(snapshots: DataFrame) -> DataFrame:
    """One row per element of each snapshot's array; ``record_no`` is its position from 1.

    Spark's JSON functions would rewrite numbers and drop repeated keys, so the
    elements are cut out of the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = array_elements(batch.column("body")[row].as_py())
                columns = {name: [batch.column(name)[row]] * len(found) for name in ("snapshot_id", "fetched_at", "source_id")}
                arrays = {name: pa.array([v.as_py() for v in values], batch.column(name).type) for name, values in columns.items()}
                yield pa.record_batch(arrays | {"record_no": pa.array(range(1, len(found) + 1), pa.int32()), "record": pa.array(found, pa.string())})

    rows = snapshots.select("snapshot_id", "fetched_at", "source_id", "body")
    return rows.mapInArrow(cut, "snapshot_id bigint, fetched_at timestamp_ntz, source_id bigint, record_no int, record string")


def publish_valid(snapshots: DataFrame, published: str, threshold: int = GATE_THRESHOLD) -> None:
    """Bring the published table at ``published`` up to each source's latest valid snapshot.

    Judging reads each body once and keeps only its verdict; records are then taken
    from the chosen snapshots alone. A run stopped half-way is repaired by the next
    one, which publishes again every source that is not up to date.
    """
    spark = snapshots.sparkSession
    order = F.max(F.struct("fetched_at", "snapshot_id")).alias("k")
    latest = judge(snapshots, threshold).where(F.col("verdict") == VERDICT_OK).groupBy("source_id").agg(order)
    if tables.folder_exists(spark, published, PUBLISHED_SCHEMA):
        current = spark.read.schema(PUBLISHED_SCHEMA).parquet(published).groupBy("source_id").agg(order.alias("now"))
        latest = latest.join(current, "source_id", "left").where(F.col("now").isNull() | (F.col("k") > F.col("now")))
    chosen = unique_snapshots(snapshots.join(latest.select("k.snapshot_id"), "snapshot_id", "left_semi"))
    (
        records(chosen)
        .hint("rebalance", "source_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_id")
        .parquet(published)
    )
