"""The quote table's column rules, checked before anything is written.

A stored quote needs a code, at most 3 characters of type and symbol, and
rates that fit DECIMAL(15,8).  Parquet enforces none of this, and a lenient
cast hides an overflow as NULL, so the rules are checked on the converted
rows: the rates are re-read without the size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.parsing import blank_to_null, rate_too_large
from ratefold.schemas import RATE_FIELDS, TEXT_FIELDS

TEXT_MAX = 3


def rules(lines: DataFrame) -> dict[str, Column]:
    """For each rule, whether a lenient line breaks it; ``lines`` holds the text fields.

    The code may be text or an INT already parsed by a declared-schema scan.
    """
    from ratefold.operators.convert import _code

    checks = {"coMoeda_null": _code(lines).isNull()}
    checks |= {f"{n}_length": F.char_length(blank_to_null(n)) > TEXT_MAX for n in TEXT_FIELDS}
    return checks | {f"{n}_range": rate_too_large(blank_to_null(n)) for n in RATE_FIELDS}


def rules_column(lines: DataFrame) -> Column:
    """Array of the rule names a lenient line breaks (empty when it keeps them all)."""
    return F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules(lines).items()]), lambda x: x.isNotNull())


def rules_broken(lines: DataFrame) -> Column:
    """How many rules a lenient line breaks; unlike the array of names, this shares its parses with the quote."""
    return sum(F.when(broken, 1).otherwise(0) for broken in rules(lines).values())


def violations(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line and broken rule."""
    return lines.select(*keep, F.explode(rules_column(lines)).alias("rule"))


def violations_per_fetch(lines: DataFrame) -> DataFrame:
    """Number of broken rules per fetch, for fetches with at least one."""
    return (
        lines.select("fetch_id", rules_broken(lines).alias("_n"))
        .where(F.col("_n") > 0)
        .groupBy("fetch_id")
        .agg(F.sum("_n").cast("bigint").alias("n_violations"))
    )


def text_violations_per_fetch(rows: DataFrame) -> DataFrame:
    """Broken text-length rules per fetch, for rows already converted strictly.

    Strict rows always carry a code and in-range rates; only the texts can
    still break a rule.
    """
    n = sum(
        (F.char_length(F.col(name)) > TEXT_MAX).cast("int") for name in TEXT_FIELDS
    )
    return (
        rows.select("fetch_id", n.alias("_n"))
        .where(F.col("_n") > 0)
        .groupBy("fetch_id")
        .agg(F.sum("_n").cast("bigint").alias("n_violations"))
    )
