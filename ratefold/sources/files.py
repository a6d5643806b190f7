"""Daily rate files: fetch responses, landed payloads and CSV scans.

A daily file is a headerless, ';'-separated, Latin-1 text with one quote per
line.  Files are handled as payload rows (one row per fetched file, the bytes
in a binary column), which keeps each file whole in a single row:

* :func:`replay_fetches` is the stand-in transport: it rebuilds each response
  from the fetch log and the logged lines, JVM-side, with one shuffle by
  fetch id.
* :func:`land_payloads` stores found files under their run date. Files are only
  ever added; :func:`read_landed` gives the latest copy of each feed day.
* :func:`scan_payloads` reads payloads back: decode, split at line ends and
  parse each line with ``from_csv`` and a declared schema.  A line keeps its
  1-based position, so repeated lines stay distinct rows.
* :func:`day_files` and :func:`read_files` do the same for daily files already
  on storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratefold.functions.parsing import DIGITS, code_bigint, latest, null_tokens_to_null
from ratefold.functions.text import file_date
from ratefold.schemas import FIELDS, FILE_SCHEMA, TEXT_SCHEMA
from ratefold.sources import tables

FILE_CHARSET = "ISO-8859-1"
# Charset names that all mean Latin-1; Spark only accepts the canonical one.
LATIN1_ALIASES = {"latin1", "latin-1", "iso-8859-1", "iso8859-1", "l1", "cp819"}

# Options for the ';' files: no quoting or escaping, so every field keeps its
# text exactly; an empty field reads as NULL.
CSV_OPTIONS = {"sep": ";", "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE"}


def spark_charset(name: str | None) -> str:
    """Map a charset name from a feed's settings to one Spark accepts."""
    if name is None or name.strip().lower() in LATIN1_ALIASES:
        return FILE_CHARSET
    return name.strip()


def line_text(lines: DataFrame) -> Column:
    """A logged line as file text: its fields joined by ';'.

    A line ends after its last non-NULL field; a NULL before that is written
    as an empty field, so every field keeps its position in the file.
    """
    last = F.greatest(*[F.when(F.col(f).isNotNull(), F.lit(i + 1)) for i, f in enumerate(FIELDS)])
    padded = F.array(*[F.coalesce(F.col(f), F.lit("")) for f in FIELDS])
    return F.array_join(F.slice(padded, F.lit(1), F.coalesce(last, F.lit(0))), ";")


def latin1_safe(text: Column) -> Column:
    """Characters a Latin-1 file cannot hold become '?', as Latin-1 encoders write them."""
    return F.regexp_replace(text, "[^\\x{00}-\\x{FF}]", "?")


def replay_fetches(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Replay the fetch log as responses: one row per fetch with its payload.

    ``outcome`` is 'ok' for status 200, 'not_found' for 404 and 'error' for
    any other status or a transport error (NULL status).  ``content`` is the
    file's bytes for 'ok' (zero bytes for a file without lines), else NULL.
    Lines are grouped by fetch id only; a group is one daily file.
    """
    by_fetch = lines.groupBy("fetch_id").agg(
        F.collect_list(F.struct(F.col("line_no"), line_text(lines).alias("text"))).alias("_lines")
    )
    eol = F.when(F.col("line_end") == "CRLF", F.lit("\r\n")).otherwise(F.lit("\n"))
    ordered = F.array_sort(F.coalesce(F.col("_lines"), F.array()))
    body = F.array_join(F.transform(ordered, lambda x: F.concat(x["text"], eol)), "")
    status = F.col("status")
    outcome = (
        F.when(status == 200, "ok").when(status == 404, "not_found").otherwise("error")
    )
    return (
        fetches.join(by_fetch, "fetch_id", "left")
        .select(
            "fetch_id",
            "feed_id",
            "run_date",
            "url",
            "fetched_at",
            "status",
            outcome.alias("outcome"),
            F.when(status == 200, F.encode(latin1_safe(body), FILE_CHARSET)).alias("content"),
        )
    )


def store_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the responses once and return a reader over the stored copy.

    Later steps read the stored responses, so a lazily planned fetch is never
    repeated by a second action.
    """
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path).select(*responses.columns)


def latest_found(responses: DataFrame) -> DataFrame:
    """The kept copy per (feed, run date): its latest status-200 response."""
    kept = (
        responses.where(F.col("status") == 200)
        .groupBy("feed_id", "run_date")
        .agg(latest("fetched_at", "fetch_id", fields=[]).alias("k"))
        .select("feed_id", "run_date", F.col("k.fetch_id").alias("fetch_id"))
    )
    return responses.join(kept, ["feed_id", "run_date", "fetch_id"], "left_semi")


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("month", T.DateType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields if f.name != "month"]


def landed_copies(spark: SparkSession, landing: str) -> DataFrame:
    """Every payload landed so far, replaced ones included."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landing).select(*LANDED_COLUMNS)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The kept payload of each (feed, run date): the latest copy landed.

    The latest copy is found from the small columns; contents are then read by
    fetch id and never compared.
    """
    copies = landed_copies(spark, landing)
    kept = copies.groupBy("feed_id", "run_date").agg(latest("fetched_at", "fetch_id", fields=[]).alias("k"))
    return copies.join(kept.select("k.fetch_id"), "fetch_id", "left_semi")


def land_payloads(payloads: DataFrame, landing: str) -> None:
    """Add the payloads not landed yet, each under its feed and run date.

    Every call writes to a folder of its own, so nothing landed earlier is deleted,
    rewritten or mixed with what a stopped job left behind. Such a job may have put
    some finished files in place; they count as landed, and running it again adds
    what is missing. Rows are sorted by run date within one folder per month: a
    folder per day would hold little more than one small file.
    """
    spark = payloads.sparkSession
    new = payloads.select(*LANDED_COLUMNS)
    if tables.folder_exists(spark, landing, LANDED_SCHEMA):
        new = new.join(landed_copies(spark, landing).select("fetch_id"), "fetch_id", "left_anti").select(*LANDED_COLUMNS)
    dated = new.withColumn("month", F.trunc("run_date", "month")).hint("rebalance", "month")
    dated.sortWithinPartitions("month", "run_date", "feed_id").write.partitionBy("month").parquet(f"{landing}/batch={uuid.uuid4().hex}")


def split_lines(content: Column, charset: str = FILE_CHARSET) -> Column:
    """Decode a payload and cut it into lines at LF or CR LF.

    The text after the last line end is a line only when it is not empty, so
    a zero-byte file has no lines and a final line end adds none.
    """
    text = F.decode(content, charset)
    parts = F.split(text, "\r?\n", -1)
    n = (
        F.when(text == "", F.lit(0))
        .when(text.endswith("\n"), F.size(parts) - 1)
        .otherwise(F.size(parts))
    )
    return F.slice(parts, F.lit(1), n)


def explode_lines(payloads: DataFrame, keep: list[str], charset: str = FILE_CHARSET) -> DataFrame:
    """One row per line: ``keep`` columns, ``line_no`` (1-based) and ``line``."""
    return payloads.select(
        *keep, F.posexplode(split_lines(F.col("content"), charset)).alias("_pos", "line")
    ).select(*keep, (F.col("_pos") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Parse each line with ``from_csv`` and the given schema (PERMISSIVE).

    A short line is padded with NULLs, extra fields are dropped, an empty
    field is NULL and a bad integer becomes NULL while the other fields keep
    their text.  The integer code is kept only when its text is ASCII digits,
    since the JVM integer parser also takes signs and non-ASCII digits.

    The parse sits inside a generator (``inline``), so it runs exactly once
    per line: filters on the parsed fields stay above it instead of copying
    the parser into every predicate.
    """
    parsed = F.inline(F.array(F.from_csv(F.col("line"), schema.simpleString(), CSV_OPTIONS)))
    raw_code = F.try_element_at(F.split(F.col("line"), ";", -1), F.lit(2)).alias("_raw_code")
    out = lines.select(*keep, "line_no", raw_code, parsed)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name == "coMoeda" and isinstance(f.dataType, T.IntegralType):
            c = F.when(F.col("_raw_code").rlike(DIGITS), c)
        cols.append(c.alias(f.name))
    return out.select(*keep, "line_no", *cols)


def scan_payloads(
    payloads: DataFrame,
    schema: T.StructType = FILE_SCHEMA,
    keep: list[str] | None = None,
    charset: str = FILE_CHARSET,
) -> DataFrame:
    """Read payload rows as daily files with a declared schema."""
    keep = keep if keep is not None else ["fetch_id"]
    return parse_lines(explode_lines(payloads, keep, charset), schema, keep)


def scan_typed(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Declared schema: text columns and an INT code."""
    return scan_payloads(payloads, FILE_SCHEMA, keep)


def scan_text(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every field as text, for the strict profile's own checks."""
    return scan_payloads(payloads, TEXT_SCHEMA, keep)


def scan_inferred(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Missing-value tokens become NULL and the code becomes a BIGINT."""
    text = scan_text(payloads, keep)
    keep = keep if keep is not None else ["fetch_id"]
    return text.select(
        *keep,
        "line_no",
        *[
            (code_bigint(null_tokens_to_null(f)) if f == "coMoeda" else null_tokens_to_null(f)).alias(f)
            for f in FIELDS
        ],
    )


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """All ``.csv`` files in a folder and those below it, each whole in one row."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(path)
    )


# A daily file on storage: the feed's folder, then the run date as file name.
DAY_FILE = r"/([0-9]{1,18})/([0-9]{8})\.csv$"

#: File contents that a task holds before it hands them on.
READ_BYTES = 8 << 20


def _entries(folders: DataFrame, path: str) -> DataFrame:
    """What lies directly in each folder of the store that holds ``path``; hidden names are left out."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [f for f in store.get_file_info(fs.FileSelector(folder)) if not re.match(r"\.|_[^=]*$", f.base_name)]
                yield pa.record_batch({"path": pa.array([f.path for f in found], pa.string()), "is_folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())})

    return folders.mapInArrow(entries, "path string, is_folder boolean")


def day_files(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """The feed days with a file named ``<feed_id>/<yyyyMMdd>.csv`` anywhere below ``path``, and that file.

    Tasks list the folders, one level after the other, into ``staging``, so the
    number of files is not bounded by the driver's memory. Files of zero bytes count
    as found. Of several files for one feed day the last by path counts.
    """
    level = spark.createDataFrame([(fs.FileSystem.from_uri(path)[1],)], "path string")
    levels: list[DataFrame] = []
    while not levels or not level.isEmpty():
        levels.append(tables.write_staging(_entries(level, path), f"{staging}/{len(levels)}"))
        level = levels[-1].where("is_folder").select("path").repartition("path")
    paths = reduce(DataFrame.union, levels).where(~F.col("is_folder")).select("path")
    named = paths.select(
        F.regexp_extract("path", DAY_FILE, 1).try_cast("bigint").alias("feed_id"),
        file_date(F.regexp_extract("path", DAY_FILE, 2)).alias("run_date"),
        "path",
    )
    named = named.where(F.col("feed_id").isNotNull() & F.col("run_date").isNotNull())
    return named.groupBy("feed_id", "run_date").agg(F.max("path").alias("path"))


def file_payloads(path: str, days: DataFrame) -> DataFrame:
    """The content of each day's file: ``feed_id``, ``run_date`` and ``content``, from what :func:`day_files` found."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(path)
        for batch in batches:
            first, held, size = 0, [], 0
            for k, name in enumerate(batch.column("path").to_pylist(), 1):
                with store.open_input_stream(name) as file:
                    held.append(file.read())
                size += len(held[-1])
                if k == batch.num_rows or size > READ_BYTES:
                    rows = batch.slice(first, len(held))
                    yield pa.record_batch({"feed_id": rows.column("feed_id"), "run_date": rows.column("run_date"), "content": pa.array(held, pa.binary())})
                    first, held, size = k, [], 0

    return days.repartition("path").mapInArrow(contents, "feed_id bigint, run_date date, content binary")


def read_files(
    spark: SparkSession, path: str, schema: T.StructType = FILE_SCHEMA, charset: str = FILE_CHARSET
) -> DataFrame:
    """Read daily files on storage: one row per line, with the file's path.

    Each file is read whole as one row, so line numbers are exact and an
    empty line still counts.
    """
    return scan_payloads(stored_files(spark, path).select("path", "content"), schema, ["path"], charset)
