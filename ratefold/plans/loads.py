"""Daily loads: land, parse, check, replace the day, audit.

A load handles any set of feed days in one Spark job instead of one run per
file. Days come from a fetch log, where the latest fetch decides: found (status
200), missing (404) or failed (any other status, or a transport error). Or they
come from a folder of files, each a found day. Every file is parsed once, into
a staging table that holds each line's quote and its faults. A day that fails
its check changes nothing.

Two profiles share the pipeline:

* ``lenient``: bad values become NULL, nothing is dropped, load time stamped on
  every row, the audit text counts deleted and loaded rows.
* ``strict``: a malformed field rejects the file, incomplete rows are dropped,
  no load time, the audit text counts loaded rows.

A load is planned, then committed, in one folder per run part:

1. plan: staged lines, outcomes, the new content of every touched date
   partition and the numbered audit rows are written to the part's folder;
2. publish: the staged partitions replace the target's;
3. audit: the planned audit rows not yet in the log are appended;
4. a ``done`` marker closes the part.

Running a stopped part again resumes after its last finished step, so no
row is added twice and no audit row is written twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators import audit as audit_ops
from ratefold.operators.checked import FAULTS, PROFILES, checked_quotes
from ratefold.operators.convert import stamped
from ratefold.operators.days import day_status
from ratefold.operators.replace import deleted_counts, new_partitions, publish, touched_dates
from ratefold.schemas import TARGET_COLUMNS
from ratefold.sources import files, tables

DAY = ["feed_id", "run_date"]
OUTCOME_COLUMNS = [
    "feed_id",
    "run_date",
    "fetch_id",
    "status",
    "error",
    "outcome",
    "lines",
    "incomplete",
    "refused",
    "n_violations",
    "deleted",
    "loaded",
    "detail",
]


@dataclass
class Part:
    """Folders of one committed unit of a run."""

    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def listed(self) -> str:
        return f"{self.root}/files"

    @property
    def folders(self) -> str:
        return f"{self.root}/folders"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def partitions(self) -> str:
        return f"{self.root}/partitions"

    @property
    def touched(self) -> str:
        return f"{self.root}/touched"

    @property
    def audit_rows(self) -> str:
        return f"{self.root}/audit_rows"

    @property
    def done(self) -> str:
        return f"{self.root}/done"


def logged_days(spark: SparkSession, fetches: DataFrame, lines: DataFrame, loc: tables.Location, days: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The fetch log's feed days (or only ``days``) with their latest status, and the files of the found ones, landed."""
    status = day_status(fetches)
    if days is not None:
        status = status.join(days.select(*DAY).distinct(), DAY, "left_semi")
    found = status.where(F.col("outcome") == "found").select("fetch_id")
    responses = files.replay_fetches(fetches.join(found, "fetch_id", "left_semi"), lines.join(found, "fetch_id", "left_semi"))
    files.land_payloads(responses, loc.landing)
    payloads = files.landed_copies(spark, loc.landing).join(found, "fetch_id", "left_semi")
    return status.select(*DAY, "fetch_id", "status", "error", "outcome"), payloads.select(*DAY, "content")


def stored_days(listed: DataFrame) -> DataFrame:
    """The feed days of files on storage: all of them are found, without a fetch."""
    return listed.select(
        *DAY,
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(200).alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.lit("found").alias("outcome"),
    )


def file_counts(staged: DataFrame) -> DataFrame:
    """Lines of each staged file, how many are incomplete or refused, the broken rules, and why the file is rejected."""
    malformed, broken = F.max("malformed"), F.sum("broken")
    detail = F.when(malformed, F.lit("campo malformado no arquivo")).when(broken > 0, F.format_string("contrato violado: %d regra(s)", broken))
    return staged.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("incomplete").alias("incomplete"),
        F.count_if(F.col("malformed") | (F.col("broken") > 0)).alias("refused"),
        broken.alias("n_violations"),
        detail.alias("detail"),
    )


def added_rows(spark: SparkSession, part: Part) -> DataFrame:
    """The rows that a planned part adds to the target, with their ``run_date``."""
    loaded = spark.read.parquet(part.outcomes).where(F.col("outcome") == "loaded").select(*DAY)
    staged = spark.read.parquet(part.staging).where(~F.col("incomplete"))
    return staged.select("run_date", *TARGET_COLUMNS).join(loaded, DAY, "left_semi")


def plan(
    spark: SparkSession,
    part: Part,
    status: DataFrame,
    payloads: DataFrame,
    loc: tables.Location,
    profile: str,
    as_of: str,
    keep_added: DataFrame | None = None,
) -> None:
    """Decide and stage everything one part changes; the target is not touched.

    ``status`` has one row per feed day, ``payloads`` the content of the found ones.
    """
    lines = checked_quotes(files.scan_text(payloads, DAY), [*DAY, "line_no"], profile, stamped(as_of))
    staged = tables.write_staging(lines.select("run_date", "line_no", *FAULTS, *TARGET_COLUMNS), part.staging)

    found = F.col("outcome") == "found"
    counts = ["lines", "incomplete", "refused", "n_violations"]
    checked = status.join(file_counts(staged), DAY, "left").withColumns({c: F.when(found, F.coalesce(c, F.lit(0))) for c in counts})
    outcome = F.when(found & (F.col("refused") == 0), "loaded").when(F.col("outcome") == "missing", "missing").otherwise("failed")
    checked = checked.withColumn("outcome", outcome)
    is_loaded = F.col("outcome") == "loaded"

    current = tables.read_target(spark, loc.target)
    deleted = deleted_counts(current, checked.where(is_loaded))
    if keep_added is not None:
        again = deleted_counts(keep_added, checked.where(is_loaded)).withColumnRenamed("deleted", "_again")
        deleted = deleted.join(again, DAY, "left").select(
            *DAY, (F.col("deleted") - F.coalesce(F.col("_again"), F.lit(0))).alias("deleted")
        )
    outcomes = checked.join(deleted, DAY, "left").withColumns(
        {
            "deleted": F.when(is_loaded, F.coalesce("deleted", F.lit(0))),
            "loaded": F.when(is_loaded, F.col("lines") - F.col("incomplete")),
        }
    )
    # Counts are stored before the target changes; the rest of the plan reads them.
    outcomes.select(*OUTCOME_COLUMNS).write.mode("overwrite").parquet(part.outcomes)
    outcomes = spark.read.parquet(part.outcomes)
    ok_days, add = outcomes.where(is_loaded).select(*DAY), added_rows(spark, part)

    new_partitions(current, ok_days, add, keep_added).write.mode("overwrite").parquet(part.partitions)
    touched_dates(ok_days, add).where(F.col("_d").isNotNull()).write.mode("overwrite").parquet(part.touched)

    rows = audit_ops.audit_rows(outcomes, profile, F.lit(as_of))
    audit_ops.numbered(rows, tables.read_audit(spark, loc.audit)).write.mode("overwrite").parquet(
        part.audit_rows
    )


def commit(spark: SparkSession, part: Part, loc: tables.Location) -> None:
    """Publish a planned part, append its audit rows, mark it done.  Idempotent."""
    touched = tables.distinct_dates(spark.read.parquet(part.touched), "_d")
    publish(spark, part.partitions, loc.target, touched)
    planned = spark.read.parquet(part.audit_rows)
    low = planned.agg(F.min("coControleExecucao")).first()[0]
    if low is not None:
        present = tables.read_audit(spark, loc.audit).where(F.col("coControleExecucao") >= low)
        missing = planned.join(present.select("coControleExecucao"), "coControleExecucao", "left_anti")
        tables.append_audit(missing, loc.audit)
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(part.done)


def run_part(
    spark: SparkSession,
    part: Part,
    days: Callable[[], tuple[DataFrame, DataFrame]],
    loc: tables.Location,
    profile: str,
    as_of: str,
    keep_added: DataFrame | None = None,
) -> DataFrame:
    """Plan (unless already planned) and commit (unless already done) one part.

    ``days`` gives the status and the payloads of the part's feed days; it is only
    called, and files are only landed, when the part has to be planned.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    if not tables.exists(spark, part.done):
        if not tables.exists(spark, part.audit_rows):
            plan(spark, part, *days(), loc, profile, as_of, keep_added)
        commit(spark, part, loc)
    return spark.read.parquet(part.outcomes).select(*OUTCOME_COLUMNS)


def load_quotes(
    spark: SparkSession,
    fetches: DataFrame,
    lines: DataFrame,
    loc: tables.Location,
    profile: str = "lenient",
    as_of: str = "2026-01-15 20:00:00",
    days: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load every fetched feed day (or only ``days``) into the target.

    Returns one row per feed day with its outcome, the file's line counts and, for
    loaded days, the rows deleted and loaded. Failed days are audited and reported
    in the result; they leave the target unchanged.
    """
    tables.ensure_tables(spark, loc.target, loc.audit)
    return run_part(spark, Part(loc.run_dir(run_id)), lambda: logged_days(spark, fetches, lines, loc, days), loc, profile, as_of)


def load_files(
    spark: SparkSession,
    folder: str,
    loc: tables.Location,
    profile: str = "strict",
    as_of: str = "2026-01-15 20:00:00",
    run_id: str | None = None,
) -> DataFrame:
    """Load daily files that lie in ``folder`` as ``<feed_id>/<yyyyMMdd>.csv``, without a fetch log.

    Each file is a found day, an empty one included, and replaces that feed day.
    Returns the same as :func:`load_quotes`, with no fetch ids.
    """
    tables.ensure_tables(spark, loc.target, loc.audit)
    part = Part(loc.run_dir(run_id))

    def days() -> tuple[DataFrame, DataFrame]:
        listed = tables.write_staging(files.day_files(spark, folder, part.folders), part.listed)
        return stored_days(listed), files.file_payloads(folder, listed)

    return run_part(spark, part, days, loc, profile, as_of)
