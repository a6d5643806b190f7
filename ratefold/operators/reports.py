"""Data-quality reports over fetched files and the stored quote table.

Every report is a grouped aggregate or a filter; groups are one file's lines
or one stored quote's copies, never a whole feed, and aggregates combine
map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratefold.functions.parsing import date_fixed
from ratefold.schemas import FIELDS, NULL_TOKENS, TARGET_COLUMNS


def fetched_lines(fetches: DataFrame, lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines of status-200 fetches with the fetch's feed and run date."""
    ok = fetches.where(F.col("status") == 200).select("fetch_id", "feed_id", "run_date", *(extra or []))
    return lines.join(ok, "fetch_id", "inner")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of 2 or more identical lines within one file (NULL equals NULL).

    Few lines repeat, so combining them where they are read would only hold a whole
    split of a compressed table in memory. They are dealt by file first.
    """
    return (
        lines.repartition("fetch_id")
        .groupBy("fetch_id", *FIELDS)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("fetch_id", "first_line_no", "copies")
    )


def other_date_rows(lines: DataFrame) -> DataFrame:
    """Lines whose parsed quote date differs from their file's run date."""
    d = date_fixed(F.col("dtReferencia"))
    return lines.select("fetch_id", "line_no", "run_date", d.alias("line_date")).where(
        F.col("line_date").isNotNull() & (F.col("line_date") != F.col("run_date"))
    )


def null_token_profile(lines: DataFrame) -> DataFrame:
    """Absent fields, empty fields and missing-value tokens per feed and field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("v")) for f in FIELDS])
    v = F.col("p.v")
    kind = (
        F.when(v.isNull(), "absent").when(v == "", "empty").when(v.isin(NULL_TOKENS), "token")
    )
    return (
        lines.select("feed_id", F.explode(pairs).alias("p"))
        .select("feed_id", F.col("p.field").alias("field"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("feed_id", "field", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def store_duplicates(store: DataFrame) -> DataFrame:
    """Quotes stored more than once per feed, currency and date.

    Two aggregation levels, both combined map-side: identical rows first, then
    their (feed, currency, date) group.
    """
    key = ["feed_id", "coMoeda", "dtReferencia"]
    rows = store.groupBy(*TARGET_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy(*key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") >= 2)
        .select(*key, F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every file.

    Lines are dealt by file before they are ranked. Ranking them where they are read
    would sort a whole split of a compressed table in memory.
    """
    w = Window.partitionBy("fetch_id").orderBy("line_no")
    return (
        lines.repartition("fetch_id")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select("fetch_id", "line_no", *FIELDS)
    )


def row_counts(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per status-200 fetch, 0 for a file without lines."""
    ok = fetches.where(F.col("status") == 200).select("fetch_id")
    counts = lines.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n"))
    return ok.join(counts, "fetch_id", "left").select(
        "fetch_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
