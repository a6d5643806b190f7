"""The volume gate as a stream: judge each new JSON feed snapshot once.

Snapshots are read with the file stream source.  ``dropDuplicates`` on the
snapshot id keeps the set of ids already judged in the state store, so a
snapshot delivered twice, in the same or a later micro-batch, is judged once;
no other state carries between batches.  Verdicts are appended to a Parquet
sink whose commit log, together with the checkpoint, makes a restarted
query neither repeat nor skip a snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratefold.operators.volume import judge
from ratefold.schemas import GATE_THRESHOLD
from ratefold.sources import tables

SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, "
    "status int, content_type string, body string"
)


def start_gate(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    threshold: int = GATE_THRESHOLD,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the gate over the snapshot files at ``source`` (a folder or glob)."""
    stream = (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    judged = judge(stream, threshold).dropDuplicates(["snapshot_id"])
    writer = (
        judged.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def run_gate(spark: SparkSession, source: str, sink: str, checkpoint: str, threshold: int = GATE_THRESHOLD) -> DataFrame:
    """Judge everything available now and return the sink's verdicts."""
    start_gate(spark, source, sink, checkpoint, threshold).awaitTermination()
    return spark.read.parquet(sink)


def recurring_gate(spark: SparkSession, sf_dir: str, threshold: int = GATE_THRESHOLD) -> DataFrame:
    """Stream the snapshot table through the gate; the verdicts appended."""
    root = f"{tables.work_root(spark)}/ratefold/recurring_gate-{uuid.uuid4().hex}"
    source = f"{sf_dir.rstrip('/')}/feed_snapshots*.parquet"
    out = run_gate(spark, source, f"{root}/verdicts", f"{root}/checkpoint", threshold)
    return out.select("snapshot_id", "source_id", "fetched_at", "n", "verdict", "message")
