"""Backfill: load every feed day since a feed's start that is not yet done.

A day is done when the audit log holds a success, replace-count or
not-found row for its feed and file name; error rows do not count, so failed
days stay pending for the next run.  Pending days without any fetch are left
out.  All pending days load in one job with the strict profile.

A backfill commits in parts, in run-date order, inside one run folder.  Each
part records the rows it added; a later part re-adds those rows where its
own deletions would remove them, so a run committed in parts ends exactly
like a run done in one go.  Running the job again with the same run id
skips finished parts and resumes a stopped one, so no day is loaded or
audited twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.text import file_name
from ratefold.operators import audit as A
from ratefold.operators.days import calendar
from ratefold.plans.loads import Part, added_rows, logged_days, run_part
from ratefold.sources import tables

DAY = ["feed_id", "run_date"]
RESULT_COLUMNS = ["feed_id", "run_date", "file_name", "outcome", "deleted", "loaded"]


def pending(feeds: DataFrame, fetches: DataFrame, audit: DataFrame, end: str) -> DataFrame:
    """Calendar days not done per the audit log and with at least one fetch."""
    cal = calendar(feeds, end).select(*DAY).withColumn("file_name", file_name(F.col("run_date")))
    done = A.done_days(audit)
    todo = cal.join(
        done, (cal["feed_id"] == done["feed_id"]) & (cal["file_name"] == done["noArquivo"]), "left_anti"
    )
    return todo.join(fetches.select(*DAY).distinct(), DAY, "left_semi").select(*DAY)


class StopRequested(Exception):
    """Raised after the requested number of parts, to model an interrupted run."""


def backfill(
    spark: SparkSession,
    feeds: DataFrame,
    fetches: DataFrame,
    lines: DataFrame,
    loc: tables.Location,
    end: str,
    as_of: str,
    run_id: str,
    parts: int = 1,
    stop_after_parts: int | None = None,
) -> DataFrame:
    """Load all pending days; returns one row per pending day of the run.

    The pending set is fixed when the run starts (stored in the run folder),
    so a resumed run works on exactly the days of the first attempt.
    """
    tables.ensure_tables(spark, loc.target, loc.audit)
    run = loc.run_dir(run_id)
    plan_path = f"{run}/pending"
    if not tables.exists(spark, plan_path):
        pending(feeds, fetches, tables.read_audit(spark, loc.audit), end).write.mode("overwrite").parquet(plan_path)
    todo = spark.read.parquet(plan_path)

    # The run dates of the plan, in order: bounded by the calendar span.
    dates = sorted(tables.distinct_dates(todo, "run_date"))
    size = max(1, -(-len(dates) // max(1, parts)))
    chunks = [dates[i : i + size] for i in range(0, len(dates), size)]
    results = []
    added = []
    for k, chunk in enumerate(chunks):
        if stop_after_parts is not None and k >= stop_after_parts:
            raise StopRequested(f"stopped after {k} parts")
        part = Part(f"{run}/part-{k:05d}")
        days = todo.where(F.col("run_date").isin(chunk))
        keep = None
        if added:
            keep = added[0]
            for a in added[1:]:
                keep = keep.unionByName(a)
        out = run_part(spark, part, lambda days=days: logged_days(spark, fetches, lines, loc, days), loc, "strict", as_of, keep)
        results.append(out)
        added.append(added_rows(spark, part))
    if not results:
        return spark.createDataFrame([], "feed_id bigint, run_date date, file_name string, outcome string, deleted bigint, loaded bigint")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*DAY, file_name(F.col("run_date")).alias("file_name"), "outcome", "deleted", "loaded")
