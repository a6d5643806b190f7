"""Per-day view of the fetch log: which feed days were found, missing or failed.

A feed day is a (feed_id, run_date) pair.  Its latest fetch (greatest
fetched_at, then fetch_id) decides it.  All of these are grouped aggregates
over the fetch log keyed by the pair, so they combine map-side; a pair is one
daily file's history, never a whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.parsing import latest
from ratefold.functions.text import compact_date, download_url, file_name, iso_date

DAY = ["feed_id", "run_date"]


def outcome_of(status: Column) -> Column:
    """found for 200, missing for 404, failed for anything else or NULL."""
    return F.when(status == 200, "found").when(status == 404, "missing").otherwise("failed")


def day_status(fetches: DataFrame) -> DataFrame:
    """One row per feed day: latest fetch id and status, and the outcome."""
    last = fetches.groupBy(*DAY).agg(
        latest("fetched_at", "fetch_id", fields=["status", "error"]).alias("k"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return last.select(
        *DAY,
        F.col("k.fetch_id").alias("fetch_id"),
        F.col("k.fetched_at").alias("fetched_at"),
        F.col("k.status").alias("status"),
        F.col("k.error").alias("error"),
        "attempts",
        outcome_of(F.col("k.status")).alias("outcome"),
    )


def found_days(fetches: DataFrame) -> DataFrame:
    """Days to replace: those whose latest fetch found a file."""
    return day_status(fetches).where(F.col("outcome") == "found").select(*DAY, "fetch_id")


def status_by_day(fetches: DataFrame) -> DataFrame:
    """Attempts, latest status and outcome, and the successful attempts per day."""
    ok = F.col("status") == 200
    agg = fetches.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("attempts"),
        latest("fetched_at", "fetch_id", fields=["status"]).alias("k"),
        F.count(F.when(ok, F.lit(1))).alias("ok_attempts"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok_at"),
    )
    return agg.select(
        *DAY,
        "attempts",
        F.col("k.fetch_id").alias("last_fetch_id"),
        F.col("k.status").alias("last_status"),
        outcome_of(F.col("k.status")).alias("outcome"),
        "ok_attempts",
        "first_ok_at",
    )


def calendar(feeds: DataFrame, end: str) -> DataFrame:
    """Every calendar day from each feed's start to ``end``, weekends included.

    ``sequence`` counts backwards when start is after end, so such feeds are
    given no days.  The generator works per feed row; the number of days per
    feed is bounded by the calendar span, not by the data volume.
    """
    end_d = F.lit(end).cast("date")
    days = F.when(
        F.col("start_date") <= end_d, F.sequence(F.col("start_date"), end_d)
    ).otherwise(F.array().cast("array<date>"))
    return feeds.select("feed_id", "base_url", F.explode(days).alias("run_date"))


def manifest(feeds: DataFrame, end: str) -> DataFrame:
    """ISO date, compact date, file name and URL per feed and calendar day."""
    cal = calendar(feeds, end)
    return cal.select(
        "feed_id",
        "run_date",
        iso_date(F.col("run_date")).alias("iso_date"),
        compact_date(F.col("run_date")).alias("compact_date"),
        file_name(F.col("run_date")).alias("file_name"),
        download_url(F.col("base_url"), F.col("run_date")).alias("url"),
    )


def missing_days(feeds: DataFrame, fetches: DataFrame, end: str) -> DataFrame:
    """Calendar days without a found file, and why."""
    cal = calendar(feeds, end).select(*DAY)
    st = day_status(fetches).select(*DAY, "outcome")
    joined = cal.join(st, DAY, "left").where(
        F.col("outcome").isNull() | (F.col("outcome") != "found")
    )
    reason = (
        F.when(F.col("outcome").isNull(), "no_attempt")
        .when(F.col("outcome") == "missing", "not_found")
        .otherwise("failed")
    )
    return joined.select(
        *DAY, reason.alias("reason"), (F.weekday("run_date") + 1).alias("iso_weekday")
    )


def late_files(fetches: DataFrame) -> DataFrame:
    """Status-200 fetches made two or more days after their run date.

    ``supersedes`` is true when an earlier status-200 fetch of the same day
    exists; it compares with the day's first successful (fetched_at, fetch_id).
    """
    ok = fetches.where(F.col("status") == 200)
    first = ok.groupBy(*DAY).agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first_ok")
    )
    start = F.col("run_date").cast("timestamp_ntz")
    late = ok.where(F.col("fetched_at") >= F.date_add("run_date", 2).cast("timestamp_ntz"))
    return late.join(first, DAY, "left").select(
        "fetch_id",
        "feed_id",
        "run_date",
        "fetched_at",
        F.timestamp_diff("HOUR", start, F.col("fetched_at")).alias("lag_hours"),
        (F.struct("fetched_at", "fetch_id") > F.col("first_ok")).alias("supersedes"),
    )
