"""File names, URLs and audit texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratefold.schemas import (
    AUDIT_TEXT_MAX,
    LOAD_TIME_SHIFT_HOURS,
    MSG_ERROR_PREFIX,
    MSG_NOT_FOUND,
    MSG_REPLACED,
    MSG_SUCCESS,
)


def compact_date(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def file_name(run_date: Column) -> Column:
    """``yyyyMMdd.csv`` for a run date."""
    return F.concat(compact_date(run_date), F.lit(".csv"))


def file_date(name: Column) -> Column:
    """The run date a ``yyyyMMdd.csv`` name stands for, NULL when it is none."""
    head = F.substring(name, 1, 8)
    return F.when(head.rlike(r"\A[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd"))


def reformat_compact(compact: Column) -> Column:
    """``yyyyMMdd`` to ``yyyy-MM-dd``; NULL when it is not a real date."""
    d = F.when(compact.rlike(r"\A[0-9]{8}\z"), F.try_to_date(compact, "yyyyMMdd"))
    return iso_date(d)


def download_url(base_url: Column, run_date: Column) -> Column:
    """Base URL followed by the file name; ``concat`` yields NULL for a NULL part."""
    return F.concat(base_url, file_name(run_date))


def shift_load_time(ts: Column) -> Column:
    """Load time stamp: a fixed three hours earlier, no time-zone rule."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(LOAD_TIME_SHIFT_HOURS))


def as_timestamp(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def clip_audit_text(text: Column) -> Column:
    """Keep the first 200 characters the audit column holds."""
    return F.substring(text, 1, AUDIT_TEXT_MAX)


def msg_success(n: Column) -> Column:
    head, tail = MSG_SUCCESS.split("{n}")
    return F.concat(F.lit(head), n.cast("string"), F.lit(tail))


def msg_replaced(deleted: Column, loaded: Column) -> Column:
    a, rest = MSG_REPLACED.split("{deleted}")
    b, c = rest.split("{loaded}")
    return F.concat(F.lit(a), deleted.cast("string"), F.lit(b), loaded.cast("string"), F.lit(c))


def msg_not_found() -> Column:
    return F.lit(MSG_NOT_FOUND)


def msg_error(detail: Column) -> Column:
    return clip_audit_text(F.concat(F.lit(MSG_ERROR_PREFIX), F.coalesce(detail, F.lit(""))))


def is_done_message(msg: Column) -> Column:
    """Audit outcomes that count a day as done: success, replace counts, not found."""
    return (
        msg.startswith("Sucesso: ")
        | (msg == F.lit(MSG_NOT_FOUND))
        | msg.rlike(r"\A[0-9]+ registros deletados, [0-9]+ carregados\z")
    )
