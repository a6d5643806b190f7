"""Volume gate for JSON record feeds.

A snapshot body should be a JSON array of records.  Its element count is
taken in one parse, after which the body is dropped; a body that is not an array (an error object, an HTML page, no body) is reported as an
error, never counted as rows.  A snapshot delivered twice is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratefold.schemas import GATE_THRESHOLD, MSG_GATE_LOW, MSG_GATE_OK, VERDICT_ERROR, VERDICT_LOW, VERDICT_OK


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot id (repeated deliveries are copies)."""
    return snapshots.dropDuplicates(["snapshot_id"])


JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def array_length(body: Column) -> Column:
    """Element count when the whole body is one JSON array, else NULL; repeated keys in a record do no harm.

    Spark's JSON parser stops at the end of the first value. So the body is parsed
    as the first of two arrays, the second of which holds the body's hash: only when
    nothing but one value stands before it does it come out as the second.
    """
    mark = F.xxhash64(body).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',["'), mark, F.lit('"]]')), "array<array<string>>", JSON_OPTIONS)
    length = lambda both: F.when((F.size(both) == 2) & (F.get(F.get(both, F.lit(1)), F.lit(0)) == mark), F.size(F.get(both, F.lit(0))))
    return F.nullif(F.get(F.transform(F.array(parsed), length), F.lit(0)), F.lit(-1)).cast("bigint")


def inspect_payload(snapshots: DataFrame) -> DataFrame:
    counted = snapshots.select("snapshot_id", F.col("body").isNotNull().alias("_any"), array_length(F.col("body")).alias("n"))
    return counted.select("snapshot_id", F.when(F.col("_any"), F.col("n").isNotNull()).alias("is_array"), "n")


def judge(snapshots: DataFrame, threshold: int = GATE_THRESHOLD) -> DataFrame:
    """Count and verdict per snapshot: valido, nvalido or error."""
    n = F.col("n")
    counted = snapshots.select("snapshot_id", "source_id", "fetched_at", array_length(F.col("body")).alias("n"))
    verdict = (
        F.when(n.isNull(), F.lit(VERDICT_ERROR))
        .when(n >= threshold, F.lit(VERDICT_OK))
        .otherwise(F.lit(VERDICT_LOW))
    )
    message = F.when(n >= threshold, F.lit(MSG_GATE_OK)).when(n.isNotNull(), F.lit(MSG_GATE_LOW))
    return counted.select(
        "snapshot_id",
        "source_id",
        "fetched_at",
        "n",
        verdict.alias("verdict"),
        message.alias("message"),
    )


def current_verdicts(judged: DataFrame) -> DataFrame:
    """Each source's verdict from its latest snapshot (fetched_at, then id)."""
    return (
        judged.groupBy("source_id")
        .agg(F.max(F.struct("fetched_at", "snapshot_id", "n", "verdict", "message")).alias("k"))
        .select(
            "source_id",
            F.col("k.snapshot_id").alias("snapshot_id"),
            F.col("k.n").alias("n"),
            F.col("k.verdict").alias("verdict"),
            F.col("k.message").alias("message"),
        )
    )


def incidents(judged: DataFrame) -> DataFrame:
    """Unbroken runs of a source's snapshots that are not ``valido``, and when the next valid one ended them.

    Rows are cut into runs within each month of a source, so its whole history never meets
    in one task. Runs left open at a month's end are then continued by the next month's first.
    """
    good = F.col("verdict") == VERDICT_OK
    at = F.struct("fetched_at", "snapshot_id")
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = judged.withColumn("month", F.trunc("fetched_at", "month")).withColumn("at", at)
    rows = rows.withColumn("before", F.max(F.when(good, at)).over(earlier("source_id", "month").orderBy("at")))
    runs = rows.groupBy("source_id", "month", "before").agg(
        F.min(F.when(~good, F.col("at"))).alias("start"),
        F.max(F.when(good, F.col("at"))).alias("end"),
        F.count_if(~good).alias("snapshots"),
        F.count_if(F.col("verdict") == VERDICT_ERROR).alias("errors"),
        F.min(F.when(~good, F.col("n"))).alias("lowest_n"),
    )
    runs = runs.where("snapshots > 0 or before is null")
    runs = runs.withColumn("after", F.max("end").over(earlier("source_id").orderBy(F.coalesce("start", "end"))))
    return (
        runs.groupBy("source_id", "after")
        .agg(
            F.min("start").alias("start"),
            F.max("end.fetched_at").alias("resolved_at"),
            *(F.sum(c).alias(c) for c in ("snapshots", "errors")),
            F.min("lowest_n").alias("lowest_n"),
        )
        .where("snapshots > 0")
        .select("source_id", F.col("start.snapshot_id").alias("first_snapshot_id"), F.col("start.fetched_at").alias("started_at"), "resolved_at", "snapshots", "errors", "lowest_n")
    )


def record_keys(snapshots: DataFrame) -> DataFrame:
    """One row per array element with its sorted distinct top-level keys.

    Elements are parsed as VARIANT so a string that happens to hold JSON text
    is not taken for an object; a body the VARIANT parser refuses (duplicate
    keys) falls back to elements as JSON text.
    """
    arrays = snapshots.where(array_length(F.col("body")).isNotNull())
    as_variant = F.transform(
        F.from_json(F.col("body"), "array<variant>"),
        lambda e: F.when(F.to_json(e).startswith("{"), F.json_object_keys(F.to_json(e))),
    )
    as_text = F.transform(
        F.from_json(F.col("body"), "array<string>"),
        lambda e: F.json_object_keys(e),
    )
    keys = F.coalesce(as_variant, as_text)
    return arrays.select("snapshot_id", F.posexplode(keys).alias("_pos", "_k")).select(
        "snapshot_id",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        F.array_sort(F.array_distinct(F.col("_k"))).alias("keys"),
    )
