"""Column expressions that parse the text fields of a daily rate file.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Regular expressions use ``\\A`` and ``\\z`` so that a trailing
line break can never slip through an anchored match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratefold.schemas import NULL_TOKENS, RATE_TYPE

DIGITS = r"\A[0-9]+\z"
DATE_FIXED = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DATE_DAYFIRST = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An optionally signed decimal numeral: digits, optionally a point or comma and digits.
NUMERAL = r"\A[+-]?[0-9]+([.,][0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """An empty field is no value."""
    return F.nullif(col_(c), F.lit(""))


def is_null_token(c: str | Column) -> Column:
    return col_(c).isin(NULL_TOKENS)


def is_missing(c: str | Column) -> Column:
    """Strict reading: absent, empty, or a missing-value token."""
    c = col_(c)
    return c.isNull() | (c == "") | c.isin(NULL_TOKENS)


def null_tokens_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~is_missing(c), c)


def code_int(c: str | Column) -> Column:
    """Currency code as INT when the text is ASCII digits within INT range."""
    c = col_(c)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def code_bigint(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def _date(c: Column, pattern: str) -> Column:
    """Day, month and year between slashes; a cast of ISO text is much faster than a date format."""
    day, month, year = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1), F.substring_index(c, "/", -1)
    return F.when(c.rlike(pattern), F.concat_ws("-", year, month, day).try_cast("date"))


def date_fixed(c: str | Column) -> Column:
    """dd/MM/yyyy naming a real calendar date, otherwise NULL; never fails."""
    return _date(col_(c), DATE_FIXED)


def date_dayfirst(c: str | Column) -> Column:
    """d/M/yyyy (1 or 2 digit day and month) naming a real date, otherwise NULL."""
    return _date(col_(c), DATE_DAYFIRST)


def decimal_comma(c: str | Column) -> Column:
    """Read every ',' as a decimal point; thousands separators are not handled."""
    return F.replace(col_(c), F.lit(","), F.lit("."))


def is_numeral(c: str | Column) -> Column:
    return col_(c).rlike(NUMERAL)


def rate_lenient(c: str | Column) -> Column:
    """Rate as DECIMAL(15,8): a numeral rounded half up, NULL for anything else.

    The cast rounds half up; a value that does not fit 7 integer digits after
    rounding overflows the type and becomes NULL. The cast stands outside the
    condition, so Spark does it once for all expressions that use the rate.
    """
    return F.when(is_numeral(c), decimal_comma(c)).try_cast(RATE_TYPE)


def rate_too_large(c: str | Column) -> Column:
    """True for a numeral of 10,000,000 or more in absolute value once rounded: it overflows the rate's type."""
    return is_numeral(c) & rate_lenient(c).isNull()


def rate_strict_valid(c: str | Column) -> Column:
    """Strict: true when the text is a numeral that fits DECIMAL(15,8)."""
    return is_numeral(c) & ~rate_too_large(c)


def latest(*order: str, fields: list[str]) -> Column:
    """``max`` over a struct: the fields of the row with the greatest ``order``.

    Used as a grouped aggregate, so Spark combines it map-side before the
    shuffle instead of sorting every row of a group.
    """
    return F.max(F.struct(*[F.col(o) for o in order], *[F.col(f) for f in fields]))
