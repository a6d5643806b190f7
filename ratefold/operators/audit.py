"""Audit rows: one per attempted feed day, with a unique increasing id.

The message texts are stored data and are kept exactly.  An audit id is the
previous greatest id plus an id that grows with the sort order of the new
rows: the rows are range-partitioned by execution time, and
``monotonically_increasing_id`` grows with partition and position, so no
single task ever numbers all rows.  Ids are unique and ordered, not dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.text import (
    file_date,
    file_name,
    is_done_message,
    msg_error,
    msg_not_found,
    msg_replaced,
    msg_success,
)
from ratefold.schemas import AUDIT_COLUMNS


def error_detail(status: Column, error: Column, batch_detail: Column) -> Column:
    """Why a day failed: the HTTP status, the transport error or the batch check."""
    return (
        F.when(status.isNull(), F.concat(F.lit("falha de transporte: "), F.coalesce(error, F.lit(""))))
        .when((status != 200) & (status != 404), F.concat(F.lit("HTTP status "), status.cast("string")))
        .otherwise(batch_detail)
    )


def cause_of(status: Column) -> Column:
    return F.when(status.isNull(), "transport").when(status != 200, "http").otherwise("batch")


def outcome_message(profile: str) -> Column:
    """Audit text of a day from its outcome columns.

    Expects ``outcome`` ('loaded', 'missing', 'failed'), ``deleted``,
    ``loaded``, ``status``, ``error`` and ``detail``.
    """
    if profile == "strict":
        ok = msg_success(F.col("loaded"))
    else:
        ok = msg_replaced(F.col("deleted"), F.col("loaded"))
    return (
        F.when(F.col("outcome") == "loaded", ok)
        .when(F.col("outcome") == "missing", msg_not_found())
        .otherwise(msg_error(error_detail(F.col("status"), F.col("error"), F.col("detail"))))
    )


def audit_rows(outcomes: DataFrame, profile: str, executed_at: Column) -> DataFrame:
    """Audit rows (without ids) for day outcomes."""
    return outcomes.select(
        "feed_id",
        executed_at.cast("timestamp_ntz").alias("dtExecucao"),
        file_name(F.col("run_date")).alias("noArquivo"),
        outcome_message(profile).alias("dsObservacao"),
    )


def previous_max_id(audit: DataFrame) -> int:
    """Greatest id in the audit log so far (0 when empty): one scalar."""
    v = audit.agg(F.max("coControleExecucao")).first()[0]
    return int(v) if v is not None else 0


def with_ids(rows: DataFrame, after: int) -> DataFrame:
    """Give rows ids above ``after`` that never decrease with ``dtExecucao``."""
    ordered = rows.orderBy("dtExecucao", "feed_id", "noArquivo")
    return ordered.withColumn(
        "coControleExecucao", F.lit(after) + F.lit(1) + F.monotonically_increasing_id()
    )


def numbered(rows: DataFrame, audit: DataFrame) -> DataFrame:
    return with_ids(rows, previous_max_id(audit)).select(*AUDIT_COLUMNS)


def done_days(audit: DataFrame) -> DataFrame:
    """(feed_id, noArquivo) pairs the audit log shows as done."""
    return (
        audit.where(F.col("noArquivo").isNotNull() & is_done_message(F.col("dsObservacao")))
        .select("feed_id", "noArquivo")
        .distinct()
    )


def file_history(audit: DataFrame) -> DataFrame:
    """Per audited file: runs, last message and whether it counts as done."""
    return (
        audit.where(F.col("noArquivo").isNotNull())
        .groupBy("feed_id", "noArquivo")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max(F.struct("dtExecucao", "coControleExecucao", "dsObservacao")).alias("k"),
            F.max(is_done_message(F.col("dsObservacao")).cast("int")).alias("_done"),
        )
        .select(
            "feed_id",
            "noArquivo",
            "runs",
            F.col("k.dsObservacao").alias("last_message"),
            (F.col("_done") == 1).alias("done"),
        )
    )


# Loaded-row count inside a success or replace-count message.
COUNT_IN_MESSAGE = r"\A(?:Sucesso: ([0-9]+) registros carregados|[0-9]+ registros deletados, ([0-9]+) carregados)\z"


def reconcile(audit: DataFrame, store: DataFrame) -> DataFrame:
    """Compare each file's last audited count with the stored rows of its date."""
    last = (
        audit.where(F.col("noArquivo").isNotNull())
        .groupBy("feed_id", "noArquivo")
        .agg(F.max(F.struct("dtExecucao", "coControleExecucao", "dsObservacao")).alias("k"))
        .select("feed_id", "noArquivo", F.col("k.dsObservacao").alias("msg"))
    )
    n = F.coalesce(
        F.nullif(F.regexp_extract("msg", COUNT_IN_MESSAGE, 1), F.lit("")),
        F.nullif(F.regexp_extract("msg", COUNT_IN_MESSAGE, 2), F.lit("")),
    )
    counted = last.where(F.col("msg").rlike(COUNT_IN_MESSAGE)).select(
        "feed_id",
        "noArquivo",
        n.cast("bigint").alias("audited"),
        file_date(F.col("noArquivo")).alias("_d"),
    )
    stored = store.groupBy("feed_id", "dtReferencia").agg(F.count(F.lit(1)).alias("stored"))
    joined = counted.join(
        stored,
        (counted["feed_id"] == stored["feed_id"]) & (counted["_d"] == stored["dtReferencia"]),
        "left",
    )
    st = F.coalesce(stored["stored"], F.lit(0)).cast("bigint")
    return joined.select(
        counted["feed_id"],
        "noArquivo",
        "audited",
        st.alias("stored"),
        (F.col("audited") == st).alias("matches"),
    )
