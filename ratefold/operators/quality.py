"""How good the published files are, and where the two load profiles differ on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.parsing import latest
from ratefold.operators.checked import checked_quotes, incomplete_line, refused_line
from ratefold.operators.days import late_files
from ratefold.schemas import QUOTE_COLUMNS

DAY = ["feed_id", "run_date"]


def feed_quality(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Shares of found days, late files, rejected files and incomplete lines per feed and month.

    Each is counted at its own level: lines are added up per file, files per
    day and days per month, so no share is weighted by another level's rows. A share
    of nothing is NULL.
    """
    per_file = lines.select("fetch_id", incomplete_line().alias("incomplete"), refused_line(lines).alias("refused")).groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("incomplete").alias("incomplete"), F.max("refused").alias("rejected")
    )
    late = late_files(fetches).select("fetch_id", F.lit(True).alias("late"))
    files = fetches.select(*DAY, "fetch_id", "fetched_at", "status").join(per_file, "fetch_id", "left").join(late, "fetch_id", "left")
    ok = F.col("status") == 200
    days = files.groupBy(*DAY).agg(
        latest("fetched_at", "fetch_id", fields=["status"]).alias("last"),
        F.count_if(ok).alias("files"),
        F.count_if(ok & F.col("late")).alias("late"),
        F.count_if(ok & F.col("rejected")).alias("rejected"),
        F.sum(F.when(ok, F.col("lines"))).alias("lines"),
        F.sum(F.when(ok, F.col("incomplete"))).alias("incomplete"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return days.groupBy("feed_id", F.trunc("run_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        share(F.count_if(F.col("last.status") == 200), F.count(F.lit(1))).alias("found_share"),
        total("files").alias("files"),
        share(total("late"), total("files")).alias("late_share"),
        share(total("rejected"), total("files")).alias("rejected_share"),
        total("lines").alias("lines"),
        share(total("incomplete"), total("lines")).alias("incomplete_share"),
    )


def unmatched(rows: DataFrame, key: list[str], first: str, second: str) -> DataFrame:
    """Compare two bags of quotes per ``key``: how many rows of each have no equal partner in the other.

    ``rows`` holds both, told apart by ``side`` (1 and -1). NULL equals NULL. Equal rows are
    added up before they meet, so repeated rows cost nothing.
    """
    left = rows.groupBy(*key, *QUOTE_COLUMNS).agg(F.sum("side").alias("n"))
    return left.groupBy(*key).agg(F.sum(F.greatest("n", F.lit(0))).alias(first), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias(second))


def compare_profiles(found: DataFrame, lines: DataFrame) -> DataFrame:
    """Found days that the strict and the lenient profile would load differently; nothing is written."""
    own = lines.join(found.select("fetch_id"), "fetch_id", "left_semi")
    sides = [
        checked_quotes(own, ["fetch_id"], profile).withColumn("side", F.lit(side)) for profile, side in (("strict", 1), ("lenient", -1))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    faulty = F.col("malformed") | (F.col("broken") > 0)
    refused = both.groupBy("fetch_id").agg(F.max(faulty & (F.col("side") == 1)).alias("strict"), F.max(faulty & (F.col("side") == -1)).alias("lenient"))
    added = both.join(refused, "fetch_id").where(~F.when(F.col("side") == 1, F.col("strict") | F.col("incomplete")).otherwise(F.col("lenient")))
    counts = unmatched(added, ["fetch_id"], "only_strict", "only_lenient")
    loads = {f"{profile}_loads": ~F.coalesce(profile, F.lit(False)) for profile in ("strict", "lenient")}
    out = found.select(*DAY, "fetch_id").join(refused, "fetch_id", "left").join(counts, "fetch_id", "left").withColumns(loads)
    out = out.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("only_strict", "only_lenient")})
    return out.where("only_strict > 0 or only_lenient > 0 or strict_loads <> lenient_loads").select(*DAY, "fetch_id", *loads, "only_strict", "only_lenient")
