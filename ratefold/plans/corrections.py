"""Reload stored days that no longer agree with the publisher's latest files.

A backfill takes a day as done once the audit log says so, and never looks at it
again, although publishers correct files weeks later. Here the stored rows
themselves are compared with what the latest files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators import audit as audit_ops
from ratefold.operators.checked import checked_quotes
from ratefold.operators.convert import stamped
from ratefold.operators.days import found_days
from ratefold.operators.quality import DAY, unmatched
from ratefold.operators.replace import new_partitions, touched_dates
from ratefold.plans.loads import Part, commit
from ratefold.schemas import QUOTE_COLUMNS, TARGET_COLUMNS
from ratefold.sources import files, tables


def current_quotes(fetches: DataFrame, lines: DataFrame, as_of: str, path: str) -> tuple[DataFrame, DataFrame]:
    """The latest files that pass the lenient checks, and their quotes, parsed once into ``path``."""
    found = found_days(fetches)
    needed = found.select("fetch_id")
    payloads = files.replay_fetches(fetches.join(needed, "fetch_id", "left_semi"), lines.join(needed, "fetch_id", "left_semi"))
    keep = ["fetch_id", "feed_id"]
    staged = tables.write_staging(checked_quotes(files.scan_text(payloads, keep), keep, "lenient", stamped(as_of)), path)
    rejected = staged.where("broken > 0").select("fetch_id").distinct()
    return found.join(rejected, "fetch_id", "left_anti"), staged.join(rejected, "fetch_id", "left_anti")


def reload_corrected(spark: SparkSession, fetches: DataFrame, lines: DataFrame, loc: tables.Location, as_of: str, run_id: str | None = None) -> DataFrame:
    """Replace the stored days that differ from the latest files, and return them with the number of differing rows.

    A day is compared when its latest file is valid and rows are stored for it. What
    counts are the quotes of that date in any of the feed's files; load times are
    ignored, and so is the audit log. All other stored rows stay. Running again finds
    nothing left to do, and a stopped run is repaired by running it again with its
    ``run_id``.
    """
    tables.ensure_tables(spark, loc.target, loc.audit)
    part = Part(loc.run_dir(run_id))
    if not tables.exists(spark, part.audit_rows):
        valid, quotes = current_quotes(fetches, lines, as_of, part.staging)
        store = tables.read_target(spark, loc.target).withColumn("run_date", F.col("dtReferencia"))
        candidates = valid.join(store.select(*DAY).distinct(), DAY, "left_semi")
        sides = [rows.select("feed_id", F.col("dtReferencia").alias("run_date"), *QUOTE_COLUMNS, F.lit(side).alias("side")) for rows, side in ((store, 1), (quotes, -1))]
        differing = unmatched(sides[0].union(sides[1]).join(candidates, DAY, "left_semi"), DAY, "only_stored", "only_files")
        listed = candidates.join(differing.where("only_stored > 0 or only_files > 0"), DAY)
        listed = tables.write_staging(listed.select(*DAY, "fetch_id", "only_stored", "only_files"), part.outcomes)
        new = quotes.withColumn("run_date", F.col("dtReferencia")).join(listed, DAY, "left_semi")
        batch = new.select("run_date", *TARGET_COLUMNS)
        new_partitions(store, listed, batch).write.mode("overwrite").parquet(part.partitions)
        touched_dates(listed, batch).write.mode("overwrite").parquet(part.touched)
        counts = [rows.join(listed, DAY, "left_semi").groupBy(*DAY).agg(F.count(F.lit(1)).alias(name)) for rows, name in ((store, "deleted"), (batch, "loaded"))]
        done = listed.join(counts[0], DAY, "left").join(counts[1], DAY, "left").na.fill(0, ["deleted", "loaded"])
        outcomes = done.withColumns({"outcome": F.lit("loaded"), "status": F.lit(200), "error": F.lit(None).cast("string"), "detail": F.lit(None).cast("string")})
        rows = audit_ops.audit_rows(outcomes, "lenient", F.lit(as_of))
        audit_ops.numbered(rows, tables.read_audit(spark, loc.audit)).write.mode("overwrite").parquet(part.audit_rows)
    if not tables.exists(spark, part.done):
        commit(spark, part, loc)
    return spark.read.parquet(part.outcomes).select(*DAY, "fetch_id", "only_stored", "only_files")
