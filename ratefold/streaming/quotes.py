"""Streamed daily loads: each fetch response replaces its feed day on arrival.

The fetch log is read as a stream.  The target must end as if every found
file had been loaded one at a time in (fetched_at, fetch_id) order, whatever
order the responses arrive in.  That sequential result has a closed form,
which makes the stream order-independent:

* a stored row of feed F dated Z survives unless some valid file of
  (F, run date Z) exists;
* a row added by file o and dated Z survives unless a valid file of
  (F, run date Z) comes after o in (fetched_at, fetch_id) order;
* rows with a NULL date always survive.

A row that has been replaced never comes back, so the target itself is all the
history the stream needs: each streamed row carries the file it came from in two
extra columns, which readers of the target do not see. Beside it lies a small log
with one row per valid file, in one folder per month. A micro-batch reads and
rewrites only the dates its files touch. A late or corrected file therefore
lands in the right place even when a newer file of the same day was processed
earlier. A batch replayed after a restart first takes out the rows it had added
itself, and appends no audit row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from ratefold.functions.text import file_name, msg_error, msg_not_found, msg_replaced, shift_load_time
from ratefold.operators import audit as A
from ratefold.operators.contract import violations_per_fetch
from ratefold.operators.convert import lenient_quotes
from ratefold.schemas import AUDIT_COLUMNS, TARGET_COLUMNS, TARGET_PARTITION, TARGET_SCHEMA
from ratefold.sources import tables

FETCH_SCHEMA = (
    "fetch_id bigint, feed_id bigint, run_date date, file_name string, url string, "
    "fetched_at timestamp_ntz, status int, content_type string, line_end string, error string"
)
ORDER = ["fetched_at", "fetch_id"]
#: Bytes of fetch log that one micro-batch takes from a backlog.
BACKLOG = 1 << 30
#: The target's columns and the file each row came from; NULL for rows stored before the stream.
ORIGIN_SCHEMA = StructType(
    [*TARGET_SCHEMA.fields, StructField("fetched_at", TimestampNTZType()), StructField("fetch_id", LongType())]
)
FILES_SCHEMA = "fetch_id bigint, feed_id bigint, run_date date, fetched_at timestamp_ntz, month string, batch bigint"


def on_dates(column: str, dates: set) -> Column:
    """Literal dates, so that a scan skips the folders of all others; None stands for rows without a date."""
    known = F.col(column).isin(sorted(d for d in dates if d is not None))
    return known | F.col(column).isNull() if None in dates else known


class StreamLoad:
    """Folders and the per-batch step of one streamed load."""

    def __init__(self, spark: SparkSession, root: str, lines: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loc = tables.Location(self.root)
        self.lines = lines
        self.files = f"{self.root}/log/files"

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id:08d}"

    def seed(self, store: DataFrame, audit: DataFrame | None = None) -> None:
        """Start from a stored quote table, which becomes the target."""
        tables.seed_target(store, self.loc.target)
        if audit is not None:
            tables.seed_audit(audit, self.loc.audit)
        tables.ensure_tables(self.spark, self.loc.target, self.loc.audit)
        self.spark.createDataFrame([], FILES_SCHEMA).write.mode("ignore").partitionBy("month", "batch").parquet(self.files)

    def stored_rows(self, dates: set) -> DataFrame:
        """The target's rows of these dates, with the file each came from."""
        return self.spark.read.schema(ORIGIN_SCHEMA).parquet(self.loc.target).where(on_dates(TARGET_PARTITION, dates))

    def latest_files(self, dates: set) -> DataFrame:
        """The latest valid file so far of each feed day among these dates."""
        days = {d for d in dates if d is not None}
        logged = self.spark.read.schema(FILES_SCHEMA).parquet(self.files)
        logged = logged.where(F.col("month").isin(sorted({f"m{d:%Y%m}" for d in days})) & on_dates("run_date", days))
        return logged.groupBy("feed_id", F.col("run_date").alias(TARGET_PARTITION)).agg(F.max(F.struct(*ORDER)).alias("_last"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        bdir = self.batch_dir(batch_id)
        if tables.exists(spark, f"{bdir}/done"):
            return
        batch.write.mode("overwrite").parquet(f"{bdir}/responses")
        fetched = spark.read.parquet(f"{bdir}/responses")

        ok = fetched.where(F.col("status") == 200).select("fetch_id", "feed_id", "run_date", "fetched_at")
        first, last = ok.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        lines = self.lines.where(F.col("fetch_id").between(first, last)).join(ok, "fetch_id", "inner")
        bad = violations_per_fetch(lines)
        valid = ok.join(bad, "fetch_id", "left_anti")
        rows = lenient_quotes(
            lines.join(valid.select("fetch_id"), "fetch_id", "left_semi"),
            ["fetch_id", "feed_id", "fetched_at", "run_date"],
            shift_load_time(F.col("fetched_at")),
        )
        # A replayed batch overwrites its own folders of the log.
        (
            valid.select("*", F.date_format("run_date", "'m'yyyyMM").alias("month"), F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch")
            .parquet(self.files)
        )
        new_rows = tables.write_staging(rows, f"{bdir}/rows")
        valid = tables.write_staging(valid, f"{bdir}/valid")
        touched = {
            r[0] for r in valid.select("run_date").union(new_rows.select(TARGET_PARTITION)).distinct().collect()
        }

        current = self.stored_rows(touched)
        others = current.join(valid.select("fetch_id"), "fetch_id", "left_anti").select(*ORIGIN_SCHEMA.names)
        here = valid.select("feed_id", F.col("run_date").alias(TARGET_PARTITION), F.lit(True).alias("_here")).distinct()
        day = ["feed_id", TARGET_PARTITION]
        replaced = F.when(F.col("fetch_id").isNull(), F.col("_here")).otherwise(F.col("_last") > F.struct(*ORDER))
        parts = (
            others.unionByName(new_rows.select(*ORIGIN_SCHEMA.names))
            .join(self.latest_files(touched), day, "left")
            .join(here, day, "left")
            .where(~F.coalesce(replaced, F.lit(False)))
            .select(*ORIGIN_SCHEMA.names)
        )

        # Deleted rows per file, counted on the target before this batch publishes.
        deleted = (
            current.select(*TARGET_COLUMNS).join(
                valid, (current["feed_id"] == valid["feed_id"]) & (current["dtReferencia"] == valid["run_date"])
            )
            .groupBy(valid["fetch_id"])
            .agg(F.count(F.lit(1)).alias("deleted"))
        )
        loaded = new_rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("loaded"))

        staging = f"{bdir}/partitions"
        parts.write.mode("overwrite").parquet(staging)

        if not tables.exists(spark, f"{bdir}/audit_rows"):
            status = F.col("status")
            msg = (
                F.when(
                    (status == 200) & F.col("_valid"),
                    msg_replaced(F.coalesce("deleted", F.lit(0)), F.coalesce("loaded", F.lit(0))),
                )
                .when(status == 404, msg_not_found())
                .when(status == 200, msg_error(F.lit("contrato violado")))
                .when(status.isNull(), msg_error(F.concat(F.lit("falha de transporte: "), F.coalesce("error", F.lit("")))))
                .otherwise(msg_error(F.concat(F.lit("HTTP status "), status.cast("string"))))
            )
            audit_rows = (
                fetched.join(valid.select("fetch_id", F.lit(True).alias("_valid")), "fetch_id", "left")
                .join(deleted, "fetch_id", "left")
                .join(loaded, "fetch_id", "left")
                .select(
                    "feed_id",
                    F.col("fetched_at").alias("dtExecucao"),
                    file_name(F.col("run_date")).alias("noArquivo"),
                    F.coalesce("_valid", F.lit(False)).alias("_valid"),
                    "status",
                    "error",
                    "deleted",
                    "loaded",
                )
                .select("feed_id", "dtExecucao", "noArquivo", msg.alias("dsObservacao"))
            )
            numbered = A.numbered(audit_rows, tables.read_audit(spark, self.loc.audit))
            numbered.write.mode("overwrite").parquet(f"{bdir}/audit_rows")

        staged = spark.read.schema(ORIGIN_SCHEMA).parquet(staging)
        tables.overwrite_partitions(staged, self.loc.target, ORIGIN_SCHEMA.names)
        left = tables.distinct_dates(staged, TARGET_PARTITION)
        tables.empty_partitions(spark, self.loc.target, sorted(touched - left - {None}))
        planned = spark.read.parquet(f"{bdir}/audit_rows")
        low = planned.agg(F.min("coControleExecucao")).first()[0]
        if low is not None:
            present = tables.read_audit(spark, self.loc.audit).where(F.col("coControleExecucao") >= low)
            tables.append_audit(
                planned.join(present.select("coControleExecucao"), "coControleExecucao", "left_anti").select(
                    *AUDIT_COLUMNS
                ),
                self.loc.audit,
            )
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{bdir}/done")


def start_stream_load(
    spark: SparkSession, source: str, load: StreamLoad, checkpoint: str, files_per_batch: int = 1, bytes_per_batch: int | None = None
):
    """Start the streamed load over fetch-log files at ``source``.

    A micro-batch rewrites every date it touches. Where many files wait that touch
    the same dates, ``bytes_per_batch`` is the better limit: it takes together as
    many files as it allows, so that their number does not multiply the writing.
    """
    limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {"maxFilesPerTrigger": files_per_batch}
    stream = spark.readStream.schema(FETCH_SCHEMA).options(**limit).parquet(source)
    return (
        stream.writeStream.foreachBatch(load.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_load_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the fetch log through the loader; the target afterwards."""
    sf = sf_dir.rstrip("/")
    root = f"{tables.work_root(spark)}/ratefold/stream_load_quotes-{uuid.uuid4().hex}"
    load = StreamLoad(spark, root, spark.read.parquet(f"{sf}/rate_lines.parquet"))
    load.seed(spark.read.parquet(f"{sf}/rate_store.parquet"))
    start_stream_load(spark, f"{sf}/rate_fetches*.parquet", load, f"{root}/checkpoint", bytes_per_batch=BACKLOG).awaitTermination()
    return tables.read_target(spark, load.loc.target)
