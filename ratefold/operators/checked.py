"""One pass over file lines: typed quotes, together with what is wrong with each.

A load has to decide about whole files before it changes anything, so it needs
each line's quote and its faults. Both come from the same parse and are staged
together; counts, rejected files and the rows to add are then read from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.parsing import code_int, date_dayfirst, is_missing, rate_lenient
from ratefold.operators.contract import TEXT_MAX, rules_broken
from ratefold.operators.convert import lenient_quotes, strict_flags
from ratefold.schemas import QUOTE_COLUMNS, RATE_FIELDS, TEXT_FIELDS

PROFILES = ("lenient", "strict")
FAULTS = ["incomplete", "malformed", "broken"]


def incomplete_line() -> Column:
    """True when a strict reading misses a field: absent, empty or a missing-value token."""
    return F.greatest(*[is_missing(c) for c in QUOTE_COLUMNS])


def broken_texts() -> Column:
    """Text rules of the quote table that a complete line breaks."""
    too_long = sum((F.char_length(c) > TEXT_MAX).cast("int") for c in TEXT_FIELDS)
    return F.when(incomplete_line(), 0).otherwise(too_long)


def refused_line(lines: DataFrame) -> Column:
    """True when a line makes the strict load refuse its file."""
    return strict_flags(lines) | (broken_texts() > 0)


def checked_quotes(lines: DataFrame, keep: list[str], profile: str, load_time: Column | None = None) -> DataFrame:
    """Each line's quote in a profile, with its faults.

    ``incomplete`` lines have a missing field and ``malformed`` ones a field that
    cannot be read; ``broken`` counts the quote table's rules that the line breaks.
    The lenient profile drops and refuses nothing but broken rules, so there the
    first two are always false.
    """
    if profile == "lenient":
        faults = [F.lit(False).alias("incomplete"), F.lit(False).alias("malformed"), rules_broken(lines).alias("broken")]
        return lenient_quotes(lines, [*keep, *faults], load_time)
    if profile != "strict":
        raise ValueError(f"profile must be one of {PROFILES}")
    return lines.select(
        *keep,
        incomplete_line().alias("incomplete"),
        strict_flags(lines).alias("malformed"),
        broken_texts().alias("broken"),
        code_int("coMoeda").alias("coMoeda"),
        date_dayfirst("dtReferencia").alias("dtReferencia"),
        F.lit(None).cast("timestamp_ntz").alias("dtExecucaoDag"),
        *TEXT_FIELDS,
        *[rate_lenient(c).alias(c) for c in RATE_FIELDS],
    )
