"""Turning file fields into typed quotes: the lenient and the strict profile.

Both profiles work on one row per file line carrying the eight fields.  The
input can come from the logged lines (all text, NULL meaning an absent field)
or from a declared-schema scan of the files (code already an INT).

* Lenient: a bad value becomes NULL and no row is dropped.
* Strict: a missing value (absent, empty or a missing-value token) drops the
  row; a malformed value, or a rate too large for DECIMAL(15,8), rejects the
  whole file.  File rejection is decided per fetch with a small anti-join on
  the rejected fetch ids, so the lines are never regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratefold.functions.parsing import (
    DIGITS,
    blank_to_null,
    code_int,
    date_dayfirst,
    date_fixed,
    is_missing,
    is_numeral,
    rate_lenient,
    rate_too_large,
)
from ratefold.functions.text import shift_load_time
from ratefold.schemas import QUOTE_COLUMNS, RATE_FIELDS


def _code(df: DataFrame) -> Column:
    if isinstance(df.schema["coMoeda"].dataType, T.IntegralType):
        return F.col("coMoeda").cast("int")
    return code_int(blank_to_null("coMoeda"))


def convert_rates(df: DataFrame, keep: list[str]) -> DataFrame:
    """Convert each rate column the batch has; an absent one is skipped."""
    present = [c for c in RATE_FIELDS if c in df.columns]
    return df.select(*keep, *[rate_lenient(blank_to_null(c)).alias(c) for c in present])


def lenient_quotes(df: DataFrame, keep: list[str], load_time: Column | None = None) -> DataFrame:
    """Lenient conversion to the quote columns, one row per input line.

    ``load_time`` (already shifted) becomes ``dtExecucaoDag`` when given.
    """
    stamp = [load_time.cast("timestamp_ntz").alias("dtExecucaoDag")] if load_time is not None else []
    return df.select(
        *keep,
        _code(df).alias("coMoeda"),
        date_fixed(blank_to_null("dtReferencia")).alias("dtReferencia"),
        *stamp,
        blank_to_null("tpMoeda").alias("tpMoeda"),
        blank_to_null("noMoeda").alias("noMoeda"),
        *[rate_lenient(blank_to_null(c)).alias(c) for c in RATE_FIELDS],
    )


def stamped(as_of: str) -> Column:
    """The run's load time stamp: ``as_of`` minus three hours."""
    return shift_load_time(F.lit(as_of).cast("timestamp_ntz"))


def complete(df: DataFrame) -> DataFrame:
    """Rows without a NULL in any of the eight quote columns."""
    return df.dropna(how="any", subset=QUOTE_COLUMNS)


def strict_flags(df: DataFrame) -> Column:
    """True when a line holds a malformed field (strict reading).

    Missing fields are never malformed.  The code must be ASCII digits that fit
    an INT, the date a real d/M/yyyy date, each rate a numeral below 10,000,000.
    """
    def present(c: str) -> Column:
        return ~is_missing(c)

    code = F.col("coMoeda").cast("string")
    bad_code = present("coMoeda") & ~(code.rlike(DIGITS) & code.try_cast("int").isNotNull())
    bad_date = present("dtReferencia") & date_dayfirst("dtReferencia").isNull()
    bad_rate = [present(c) & (~is_numeral(c) | rate_too_large(c)) for c in RATE_FIELDS]
    out = bad_code | bad_date
    for b in bad_rate:
        out = out | b
    return out


def strict_quotes(df: DataFrame, keep: list[str]) -> DataFrame:
    """Strict conversion of text lines; ``keep`` must include ``fetch_id``.

    A fetch with any malformed field gives no rows; the others give one row per
    line without a missing field.
    """
    flagged = df.withColumn("_bad", strict_flags(df))
    rejected = flagged.where("_bad").select("fetch_id").distinct()
    complete_rows = ~F.greatest(*[is_missing(c) for c in QUOTE_COLUMNS])
    kept = flagged.join(rejected, "fetch_id", "left_anti").where(complete_rows)
    return kept.select(
        *keep,
        code_int("coMoeda").alias("coMoeda"),
        date_dayfirst("dtReferencia").alias("dtReferencia"),
        F.col("tpMoeda"),
        F.col("noMoeda"),
        *[rate_lenient(c).alias(c) for c in RATE_FIELDS],
    )


def rejected_fetches(df: DataFrame) -> DataFrame:
    """Fetch ids whose file holds a malformed field (strict reading)."""
    return df.where(strict_flags(df)).select("fetch_id").distinct()
