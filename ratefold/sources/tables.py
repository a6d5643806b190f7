"""The stored quote table (target) and the audit log, as Parquet datasets.

The target is partitioned by quote date, so replacing a day rewrites one
date folder and a date filter prunes every other folder.  Rows with a NULL
date live in Spark's default partition and are never deleted.  The audit log
is append-only and unpartitioned.

Writes go through Spark's own commit protocol; a failed task is retried and
never leaves half a file behind.  Replacing partitions uses *dynamic*
partition overwrite set on the write itself, which rewrites only the date
folders present in the written data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratefold.schemas import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    TARGET_COLUMNS,
    TARGET_PARTITION,
    TARGET_SCHEMA,
)


class Location:
    """Where one deployment keeps its target, audit log and landed files."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.target = f"{self.root}/target"
        self.audit = f"{self.root}/audit"
        self.landing = f"{self.root}/landing"

    def run_dir(self, run_id: str | None = None) -> str:
        """A folder of its own for one run's staging tables and ledger."""
        return f"{self.root}/runs/{run_id or uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed dataset (its _SUCCESS marker)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def folder_exists(spark: SparkSession, path: str, schema) -> bool:
    """True when ``path`` exists as a dataset folder.

    Datasets written with dynamic partition overwrite carry no _SUCCESS
    marker at their root, so this checks the folder itself: with a given
    schema, Spark resolves the path without reading any file.
    """
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and run tables.

    Only a session on a local master may leave ``spark.checkpoint.dir`` unset;
    its run tables then go to this machine's temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        root = tempfile.gettempdir()
    return root.rstrip("/")


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The target in stored column order (the partition column moves back)."""
    return spark.read.schema(TARGET_SCHEMA).parquet(path).select(*TARGET_COLUMNS)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path).select(*AUDIT_COLUMNS)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def ensure_tables(spark: SparkSession, target: str, audit: str) -> None:
    """Create the target and audit datasets where absent; existing rows stay.

    ``mode("ignore")`` writes nothing when data already exists at the path.
    """
    (
        _empty(spark, TARGET_SCHEMA)
        .write.mode("ignore")
        .partitionBy(TARGET_PARTITION)
        .parquet(target)
    )
    _empty(spark, AUDIT_SCHEMA).write.mode("ignore").parquet(audit)


def seed_target(rows: DataFrame, target: str) -> None:
    """Write a whole quote table as the target, partitioned by date."""
    (
        rows.select(*TARGET_COLUMNS)
        .hint("rebalance", TARGET_PARTITION)
        .write.mode("overwrite")
        .partitionBy(TARGET_PARTITION)
        .parquet(target)
    )


def seed_audit(rows: DataFrame, audit: str) -> None:
    rows.select(*AUDIT_COLUMNS).write.mode("overwrite").parquet(audit)


def append_target(rows: DataFrame, target: str) -> None:
    """Append rows by column name, keeping duplicates; nothing is rewritten."""
    (
        rows.select(*TARGET_COLUMNS)
        .hint("rebalance", TARGET_PARTITION)
        .write.mode("append")
        .partitionBy(TARGET_PARTITION)
        .parquet(target)
    )


def append_audit(rows: DataFrame, audit: str) -> None:
    rows.select(*AUDIT_COLUMNS).write.mode("append").parquet(audit)


def overwrite_partitions(rows: DataFrame, target: str, columns: list[str] = TARGET_COLUMNS) -> None:
    """Replace exactly the date folders present in ``rows``.

    Rows are gathered by date, and adaptive execution splits a large date over
    several tasks, so small dates get one file and large ones are not held up.
    """
    (
        rows.select(*columns)
        .hint("rebalance", TARGET_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(TARGET_PARTITION)
        .parquet(target)
    )


def empty_partitions(spark: SparkSession, target: str, dates: list) -> None:
    """Leave the given date folders holding no rows.

    Dynamic overwrite cannot express "no rows", so each emptied date gets an
    overwrite of its own folder with an empty DataFrame.  The list holds
    calendar dates of one run, bounded by the dates the run touches.
    """
    cols = [c for c in TARGET_COLUMNS if c != TARGET_PARTITION]
    empty = _empty(spark, TARGET_SCHEMA).select(*cols)
    for d in dates:
        empty.write.mode("overwrite").parquet(f"{target}/{TARGET_PARTITION}={d.isoformat()}")


def write_staging(rows: DataFrame, path: str) -> DataFrame:
    """Write a run's batch to its own staging table, replacing what it held."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path).select(*rows.columns)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def distinct_dates(df: DataFrame, column: str) -> set:
    """Distinct non-NULL dates of a column, on the driver.

    Only used for the dates one run touches: bounded by the calendar span of
    the run, not by the number of rows.
    """
    return {r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()}


def with_defaults(rows: DataFrame, defaults: dict) -> DataFrame:
    """Fill the target columns a writer omits: given defaults, else NULL.

    Only absent columns are filled; an explicit NULL in a supplied column
    stays NULL.
    """
    cols = []
    for field in TARGET_SCHEMA.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
