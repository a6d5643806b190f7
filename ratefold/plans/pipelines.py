"""End-to-end jobs: daily loads, replacing days, audits, backfill.

Each job copies ``rate_store`` and ``load_audit`` into a fresh deployment
folder, runs the load there and returns what the contract of the job asks
for: the target afterwards, the day outcomes, or the audit rows the run
appended.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.text import file_name, msg_not_found
from ratefold.operators.audit import numbered
from ratefold.operators.days import day_status
from ratefold.plans import backfill as B
from ratefold.plans.corrections import reload_corrected
from ratefold.plans.jobs import fresh_location, seeded_location, table
from ratefold.plans.loads import load_quotes
from ratefold.plans.records import PUBLISHED_SCHEMA, publish_valid
from ratefold.schemas import DEFAULT_AS_OF, DEFAULT_DAY, DEFAULT_END, DEFAULT_LATEST_AS_OF, GATE_THRESHOLD, RUN_HOUR
from ratefold.sources import tables

DAY = ["feed_id", "run_date"]
AUDIT_OUT = ["feed_id", "noArquivo", "dtExecucao", "dsObservacao"]


def _load(spark: SparkSession, sf_dir: str, name: str, profile: str, as_of: str, days: DataFrame | None = None):
    loc = seeded_location(spark, sf_dir, name)
    before = tables.read_audit(spark, loc.audit).agg(F.max("coControleExecucao")).first()[0] or 0
    outcomes = load_quotes(
        spark,
        table(spark, sf_dir, "rate_fetches"),
        table(spark, sf_dir, "rate_lines"),
        loc,
        profile=profile,
        as_of=as_of,
        days=days,
    )
    new_audit = tables.read_audit(spark, loc.audit).where(F.col("coControleExecucao") > before)
    return loc, outcomes, new_audit


def load_quotes_strict(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Strict load of every fetched day; the target afterwards."""
    loc, _, _ = _load(spark, sf_dir, "load_quotes_strict", "strict", as_of)
    return tables.read_target(spark, loc.target)


def load_quotes_lenient(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lenient load of every fetched day; the target afterwards."""
    loc, _, _ = _load(spark, sf_dir, "load_quotes_lenient", "lenient", as_of)
    return tables.read_target(spark, loc.target)


def load_quotes_strict_report(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each day's outcome in a strict load of every fetched day, with the counts of its file."""
    _, outcomes, _ = _load(spark, sf_dir, "load_quotes_strict_report", "strict", as_of)
    counts = ["lines", "incomplete", "refused", "deleted", "loaded"]
    return outcomes.select(*DAY, file_name(F.col("run_date")).alias("file_name"), "fetch_id", "status", "outcome", *counts)


def reload_corrected_days(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored days that differ from the publisher's latest files, which are reloaded."""
    loc = seeded_location(spark, sf_dir, "reload_corrected_days")
    return reload_corrected(spark, table(spark, sf_dir, "rate_fetches"), table(spark, sf_dir, "rate_lines"), loc, as_of)


def publish_valid_records(spark: SparkSession, sf_dir: str, threshold: int = GATE_THRESHOLD) -> DataFrame:
    """The records of each JSON source's latest valid snapshot, read from the published table."""
    published = f"{fresh_location(spark, 'publish_valid_records').root}/published"
    publish_valid(table(spark, sf_dir, "feed_snapshots"), published, threshold)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(published).select("snapshot_id", "record_no", "source_id", "record")


def _days_on(spark: SparkSession, sf_dir: str, day: str) -> DataFrame:
    return (
        table(spark, sf_dir, "rate_fetches")
        .where(F.col("run_date") == F.lit(day).cast("date"))
        .select(*DAY)
        .distinct()
    )


def replace_day(spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace one run date for every feed whose latest fetch found a valid file."""
    loc, _, _ = _load(spark, sf_dir, "replace_day", "lenient", as_of, _days_on(spark, sf_dir, day))
    return tables.read_target(spark, loc.target)


def delete_day(spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Remove every stored row dated ``day``; NULL-dated rows stay.

    The rows removed per feed are counted before the partition is emptied and
    kept in the run folder as the job's report.
    """
    loc = seeded_location(spark, sf_dir, "delete_day", audit=False)
    d = F.lit(day).cast("date")
    current = tables.read_target(spark, loc.target)
    report = current.where(F.col("dtReferencia") == d).groupBy("feed_id").agg(F.count(F.lit(1)).alias("removed"))
    report.write.mode("overwrite").parquet(f"{loc.root}/removed_per_feed")
    tables.empty_partitions(spark, loc.target, [datetime.date.fromisoformat(day)])
    return tables.read_target(spark, loc.target)


def guarded_publish(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Found days with their violation count and whether they were published."""
    _, outcomes, _ = _load(spark, sf_dir, "guarded_publish", "lenient", as_of)
    found = outcomes.where(F.col("status") == 200)
    return found.select(
        *DAY,
        "fetch_id",
        F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
        (F.col("outcome") == "loaded").alias("published"),
    )


def affected_counts(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows deleted and inserted for every replaced day."""
    _, outcomes, _ = _load(spark, sf_dir, "affected_counts", "lenient", as_of)
    return outcomes.where(F.col("outcome") == "loaded").select(*DAY, "deleted", "loaded")


def _audit_of(outcomes: DataFrame, new_audit: DataFrame, which: str) -> DataFrame:
    days = outcomes.where(F.col("outcome") == which).select("feed_id", file_name(F.col("run_date")).alias("noArquivo"))
    return new_audit.join(days, ["feed_id", "noArquivo"], "left_semi").select(*AUDIT_OUT)


def audit_success(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit rows of successful strict loads."""
    _, outcomes, new_audit = _load(spark, sf_dir, "audit_success", "strict", as_of)
    return _audit_of(outcomes, new_audit, "loaded")


def audit_replace_counts(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit rows of lenient loads, counting deleted and loaded rows."""
    _, outcomes, new_audit = _load(spark, sf_dir, "audit_replace_counts", "lenient", as_of)
    return _audit_of(outcomes, new_audit, "loaded")


def audit_missing(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit the days whose file was not found; only the fetch log is needed for that."""
    loc = fresh_location(spark, "audit_missing")
    tables.ensure_tables(spark, loc.target, loc.audit)
    missing = day_status(table(spark, sf_dir, "rate_fetches")).where(F.col("outcome") == "missing")
    rows = missing.select("feed_id", F.lit(as_of).cast("timestamp_ntz").alias("dtExecucao"), file_name(F.col("run_date")).alias("noArquivo"), msg_not_found().alias("dsObservacao"))
    tables.append_audit(numbered(rows, tables.read_audit(spark, loc.audit)), loc.audit)
    return tables.read_audit(spark, loc.audit).select(*AUDIT_OUT)


def audit_error(
    spark: SparkSession, sf_dir: str, profile: str = "lenient", as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Audit rows of failed days, with the cause and the latest status."""
    _, outcomes, new_audit = _load(spark, sf_dir, "audit_error", profile, as_of)
    failed = outcomes.where(F.col("outcome") == "failed").select(
        "feed_id",
        file_name(F.col("run_date")).alias("noArquivo"),
        F.when(F.col("status").isNull(), "transport")
        .when(F.col("status") != 200, "http")
        .otherwise("batch")
        .alias("cause"),
        "status",
    )
    return new_audit.join(failed, ["feed_id", "noArquivo"], "inner").select(*AUDIT_OUT, "cause", "status")


def backfill_quotes(spark: SparkSession, sf_dir: str, end: str = DEFAULT_END, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every pending feed day in one job, strict profile."""
    loc = seeded_location(spark, sf_dir, "backfill_quotes")
    return B.backfill(
        spark,
        table(spark, sf_dir, "rate_feeds"),
        table(spark, sf_dir, "rate_fetches"),
        table(spark, sf_dir, "rate_lines"),
        loc,
        end,
        as_of,
        run_id="backfill",
    )


def resume_backfill(
    spark: SparkSession,
    sf_dir: str,
    end: str = DEFAULT_END,
    as_of: str = DEFAULT_AS_OF,
    parts: int = 3,
    stop_after_parts: int = 1,
) -> DataFrame:
    """A backfill stopped after some parts, then run again to the end."""
    loc = seeded_location(spark, sf_dir, "resume_backfill")
    args = (
        spark,
        table(spark, sf_dir, "rate_feeds"),
        table(spark, sf_dir, "rate_fetches"),
        table(spark, sf_dir, "rate_lines"),
        loc,
        end,
        as_of,
    )
    try:
        B.backfill(*args, run_id="resume", parts=parts, stop_after_parts=stop_after_parts)
    except B.StopRequested:
        pass
    return B.backfill(*args, run_id="resume", parts=parts)


def latest_day(as_of: str) -> F.Column:
    """The latest complete day: the date of ``as_of`` minus 20 hours, minus one day."""
    shifted = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(RUN_HOUR))
    return F.date_sub(F.to_date(shifted), 1)


def load_latest_day(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_LATEST_AS_OF) -> DataFrame:
    """Load only the latest complete day for every feed, lenient profile."""
    fetches = table(spark, sf_dir, "rate_fetches").where(
        (F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz")) & (F.col("run_date") == latest_day(as_of))
    )
    loc = seeded_location(spark, sf_dir, "load_latest_day")
    outcomes = load_quotes(spark, fetches, table(spark, sf_dir, "rate_lines"), loc, profile="lenient", as_of=as_of)
    return outcomes.select(*DAY, file_name(F.col("run_date")).alias("file_name"), "outcome", "deleted", "loaded")
