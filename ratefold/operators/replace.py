"""Replacing whole feed days in the stored quote table.

A load deletes the stored rows of each replaced feed day (rows of that feed
dated its run date) and then adds the day's batch, whatever the batch rows
are dated.  All deletions of a run happen before all additions, so the
result does not depend on day order, and rows with a NULL date are never
deleted.

Parquet has no row-level delete, so a run computes the new content of every
date partition it touches and then swaps those partitions in:

1. ``touched`` = replaced run dates plus the dates the batch rows carry.
2. Stored rows of touched dates are read (partition pruning keeps the scan
   to those folders), the replaced feed days are anti-joined away, and the
   batch is added.  Counts of deleted and loaded rows are taken here.
3. The new partitions go to the run's staging folder first (one plain
   Parquet dataset), so the target is only changed by a plan that reads a
   finished staging copy, never the folders it replaces.
4. Staging is published with dynamic partition overwrite; touched dates
   left without rows are emptied explicitly.

If publishing stops part way, running the publish again from the same
staging folder repairs the target: staging holds the complete new content of
every touched date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.schemas import TARGET_COLUMNS, TARGET_PARTITION
from ratefold.sources import tables

DAY = ["feed_id", "run_date"]


def _on_day(rows: DataFrame, days: DataFrame):
    return (rows["feed_id"] == days["feed_id"]) & (rows["dtReferencia"] == days["run_date"])


def deleted_counts(current: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows per replaced feed day (0 rows give no entry)."""
    d = days.select(*DAY)
    return (
        current.join(d, _on_day(current, d), "inner")
        .groupBy(d["feed_id"], d["run_date"])
        .agg(F.count(F.lit(1)).alias("deleted"))
    )


def loaded_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*DAY).agg(F.count(F.lit(1)).alias("loaded"))


def touched_dates(days: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        days.select(F.col("run_date").alias("_d"))
        .unionByName(batch.select(F.col("dtReferencia").alias("_d")))
        .distinct()
    )


def new_partitions(
    current: DataFrame, days: DataFrame, batch: DataFrame, keep_added: DataFrame | None = None
) -> DataFrame:
    """The full new content of every date partition the run touches.

    ``keep_added`` holds rows an earlier part of the same run already added;
    they are re-added where this part's deletions would remove them, so a run
    committed in parts ends exactly like a run done in one go.
    """
    # Literal dates, unlike a join, let the scan skip all other date folders; a run touches calendar days only.
    touched = [r[0] for r in touched_dates(days, batch).collect()]
    stored_date = F.col(TARGET_PARTITION)
    in_touched = current.where(stored_date.isin([t for t in touched if t is not None]) | (stored_date.isNull() if None in touched else F.lit(False)))
    d = days.select(*DAY)
    kept = in_touched.join(d, _on_day(in_touched, d), "left_anti")
    out = kept.select(*TARGET_COLUMNS).unionByName(batch.select(*TARGET_COLUMNS))
    if keep_added is not None:
        back = keep_added.join(d, _on_day(keep_added, d), "left_semi")
        out = out.unionByName(back.select(*TARGET_COLUMNS))
    return out


def publish(spark: SparkSession, staging: str, target: str, touched: set) -> None:
    """Swap the staged partitions into the target; empty touched dates without rows."""
    staged = tables.read_target(spark, staging)
    tables.overwrite_partitions(staged, target)
    present = tables.distinct_dates(staged, TARGET_PARTITION)
    tables.empty_partitions(spark, target, sorted(touched - present))


def replace_days(
    spark: SparkSession,
    target: str,
    days: DataFrame,
    batch: DataFrame,
    staging: str,
    keep_added: DataFrame | None = None,
) -> None:
    """Replace the given feed days of the target with the batch.

    ``days`` holds (feed_id, run_date); ``batch`` the rows to add, in target
    columns plus the ``run_date`` of the day each belongs to.
    """
    current = tables.read_target(spark, target)
    parts = new_partitions(current, days, batch, keep_added)
    parts.write.mode("overwrite").parquet(staging)
    touched = tables.distinct_dates(touched_dates(days, batch), "_d")
    publish(spark, staging, target, touched)
