"""Ready-to-run jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables
(``rate_feeds``, ``rate_fetches``, ``rate_lines``, ``rate_store``,
``load_audit``, ``feed_snapshots``, one Parquet dataset each) and returns a
DataFrame.  Jobs that write (landing, staging, target, audit) do so in a
fresh folder under the session's ``spark.checkpoint.dir``: the shared folder
a cluster names for restartable state.  A job that starts from the stored
quote table first copies ``rate_store`` and ``load_audit`` there, so the
source tables are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions import parsing as P
from ratefold.functions import text as X
from ratefold.operators import audit as A
from ratefold.operators import days as D
from ratefold.operators import quality as Q
from ratefold.operators import rates
from ratefold.operators import reports as R
from ratefold.operators import volume as V
from ratefold.operators.contract import violations
from ratefold.operators.convert import complete, convert_rates, lenient_quotes, stamped, strict_quotes
from ratefold.plans.loads import load_quotes
from ratefold.schemas import (
    DEFAULT_AS_OF,
    DEFAULT_DAY,
    DEFAULT_END,
    DEFAULT_LATEST_AS_OF,
    DEFAULT_START,
    FIELDS,
    QUOTE_COLUMNS,
    RATE_FIELDS,
    RUN_HOUR,
    TARGET_COLUMNS,
)
from ratefold.sources import files, tables

QUOTE_OUT = ["fetch_id", "line_no", "feed_id", *QUOTE_COLUMNS]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def fresh_location(spark: SparkSession, name: str) -> tables.Location:
    """A new deployment folder for one job run, under the checkpoint folder."""
    return tables.Location(f"{tables.work_root(spark)}/ratefold/{name}-{uuid.uuid4().hex}")


def seeded_location(spark: SparkSession, sf_dir: str, name: str, audit: bool = True) -> tables.Location:
    """A deployment whose target and audit log start as the given tables."""
    loc = fresh_location(spark, name)
    tables.seed_target(table(spark, sf_dir, "rate_store"), loc.target)
    if audit:
        tables.seed_audit(table(spark, sf_dir, "load_audit"), loc.audit)
    return loc


def ok_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "rate_fetches").where(F.col("status") == 200)


def fetched_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.fetched_lines(table(spark, sf_dir, "rate_fetches"), table(spark, sf_dir, "rate_lines"))


def responses(spark: SparkSession, sf_dir: str, only_ok: bool = True) -> DataFrame:
    fetches = table(spark, sf_dir, "rate_fetches")
    if only_ok:
        fetches = fetches.where(F.col("status") == 200)
    return files.replay_fetches(fetches, table(spark, sf_dir, "rate_lines"))


# ---------------------------------------------------------------- scans


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fetched file read with the declared schema (INT code, text fields)."""
    return files.scan_typed(responses(spark, sf_dir), ["fetch_id"]).select("fetch_id", "line_no", *FIELDS)


def csv_scan_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fetched file with missing-value tokens as NULL and a BIGINT code."""
    return files.scan_inferred(responses(spark, sf_dir), ["fetch_id"]).select("fetch_id", "line_no", *FIELDS)


def clean_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed quotes of every fetched file, without rows holding a NULL."""
    scan = files.scan_typed(responses(spark, sf_dir), ["fetch_id", "feed_id"])
    return complete(lenient_quotes(scan, ["fetch_id", "line_no", "feed_id"])).select(*QUOTE_OUT)


def sql_projection(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lenient conversion of every fetched line into the target columns."""
    lines = fetched_lines(spark, sf_dir)
    out = lenient_quotes(lines, ["fetch_id", "line_no", "feed_id"], stamped(as_of))
    return out.select("fetch_id", "line_no", "feed_id", *TARGET_COLUMNS[1:])


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict conversion: malformed files give nothing, incomplete rows go."""
    return strict_quotes(fetched_lines(spark, sf_dir), ["fetch_id", "line_no", "feed_id"]).select(*QUOTE_OUT)


def reorder_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strict batch in the target's column order, load time NULL."""
    batch = drop_incomplete(spark, sf_dir).withColumn("dtExecucaoDag", F.lit(None).cast("timestamp_ntz"))
    return batch.select("fetch_id", "line_no", *TARGET_COLUMNS[1:])


def convert_if_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate conversion of a batch that lacks the parVenda column."""
    scan = csv_scan_typed(spark, sf_dir).drop("parVenda")
    return convert_rates(scan, ["fetch_id", "line_no"])


def enforce_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (line, rule) the target's column rules refuse."""
    return violations(fetched_lines(spark, sf_dir), ["fetch_id", "line_no"])


# ---------------------------------------------------------------- fetch and land


def fetch_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the fetch log as responses, stored once under the run folder."""
    loc = fresh_location(spark, "fetch_files")
    stored = files.store_responses(responses(spark, sf_dir, only_ok=False), f"{loc.root}/responses")
    return stored.select("fetch_id", "feed_id", "run_date", "url", "status", "outcome", "content")


def land_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the kept copy of each found file; report what the landing holds."""
    loc = fresh_location(spark, "land_raw")
    stored = files.store_responses(responses(spark, sf_dir), f"{loc.root}/responses")
    files.land_payloads(files.latest_found(stored), loc.landing)
    landed = files.read_landed(spark, loc.landing)
    text = F.decode(F.col("content"), files.FILE_CHARSET)
    return landed.select(
        "feed_id",
        "run_date",
        "fetch_id",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        (F.size(F.split(text, "\n", -1)) - 1).cast("int").alias("n_lines"),
    )


# ---------------------------------------------------------------- storage


def parquet_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean quotes, replacing what the dataset held, and read them back."""
    return tables.write_staging(clean_quotes(spark, sf_dir).select(*QUOTE_OUT), f"{fresh_location(spark, 'parquet_write').root}/quotes")


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of the stored quote table."""
    return tables.read_target(spark, f"{sf_dir.rstrip('/')}/rate_store.parquet")


def table_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the clean quotes to the target by name, keeping duplicates."""
    loc = seeded_location(spark, sf_dir, "table_append", audit=False)
    rows = clean_quotes(spark, sf_dir).withColumn("dtExecucaoDag", F.lit(None).cast("timestamp_ntz"))
    tables.append_target(rows, loc.target)
    return tables.read_target(spark, loc.target)


def staging_overwrite(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stage two batches one after the other; only the last remains."""
    loc = fresh_location(spark, "staging_overwrite")
    batch = sql_projection(spark, sf_dir, as_of)
    path = f"{loc.root}/staging"
    tables.write_staging(batch.limit(0), path)
    return tables.write_staging(batch, path)


def insert_from_staging(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Copy every staged row into the target by column name."""
    loc = seeded_location(spark, sf_dir, "insert_from_staging", audit=False)
    staged = tables.write_staging(sql_projection(spark, sf_dir, as_of), f"{loc.root}/staging")
    tables.append_target(staged, loc.target)
    return tables.read_target(spark, loc.target)


def ensure_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create target and audit where absent, twice; count their rows."""
    loc = seeded_location(spark, sf_dir, "ensure_tables")
    for _ in range(2):
        tables.ensure_tables(spark, loc.target, loc.audit)
    t = tables.read_target(spark, loc.target).select(F.lit("target").alias("table_name"))
    a = tables.read_audit(spark, loc.audit).select(F.lit("audit").alias("table_name"))
    counts = t.unionByName(a).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([("target",), ("audit",)], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def column_defaults(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write rows with only some columns; the others get their defaults."""
    loc = fresh_location(spark, "column_defaults")
    tables.ensure_tables(spark, loc.target, loc.audit)
    supplied = clean_quotes(spark, sf_dir).select("feed_id", "coMoeda", "tpMoeda", "noMoeda", "txCompra")
    defaults = {"dtReferencia": F.to_date(F.lit(as_of).cast("timestamp_ntz"))}
    tables.append_target(tables.with_defaults(supplied, defaults), loc.target)
    return tables.read_target(spark, loc.target)


# ---------------------------------------------------------------- day selection


def skip_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed days whose latest fetch found a file."""
    return D.found_days(table(spark, sf_dir, "rate_fetches"))


def load_status_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.status_by_day(table(spark, sf_dir, "rate_fetches"))


def file_manifest(spark: SparkSession, sf_dir: str, end: str = DEFAULT_END) -> DataFrame:
    return D.manifest(table(spark, sf_dir, "rate_feeds"), end)


def missing_days_report(spark: SparkSession, sf_dir: str, end: str = DEFAULT_END) -> DataFrame:
    return D.missing_days(table(spark, sf_dir, "rate_feeds"), table(spark, sf_dir, "rate_fetches"), end)


def late_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.late_files(table(spark, sf_dir, "rate_fetches"))


def day_filter(spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Fetch attempts whose timestamp falls on ``day`` (no time zone)."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return (
        table(spark, sf_dir, "rate_fetches")
        .where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
        .select("fetch_id", "feed_id", "run_date", "fetched_at", "status")
    )


# ---------------------------------------------------------------- reports


def duplicate_lines_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.duplicate_lines(fetched_lines(spark, sf_dir))


def other_date_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.other_date_rows(fetched_lines(spark, sf_dir))


def null_token_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.null_token_profile(fetched_lines(spark, sf_dir))


def store_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.store_duplicates(table(spark, sf_dir, "rate_store"))


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.preview(fetched_lines(spark, sf_dir))


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.row_counts(table(spark, sf_dir, "rate_fetches"), table(spark, sf_dir, "rate_lines"))


def feed_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publisher quality per feed and month."""
    return Q.feed_quality(table(spark, sf_dir, "rate_fetches"), table(spark, sf_dir, "rate_lines"))


def compare_loaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Found days that the strict and the lenient load would store differently."""
    return Q.compare_profiles(skip_missing(spark, sf_dir), table(spark, sf_dir, "rate_lines"))


# ---------------------------------------------------------------- rates over time


def daily_rates(spark: SparkSession, sf_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The rate in force on every calendar day, for every currency of every feed."""
    return rates.daily_rates(table(spark, sf_dir, "rate_store"), start, end)


def monthly_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average and closing rates of every currency for each month."""
    return rates.monthly_rates(table(spark, sf_dir, "rate_store"))


def quote_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each published quote and the time it was in force."""
    return rates.quote_versions(clean_quotes(spark, sf_dir), table(spark, sf_dir, "rate_fetches"))


def sudden_rate_moves(spark: SparkSession, sf_dir: str, max_move: float = 0.02) -> DataFrame:
    """Quotes that moved by more than ``max_move`` since the currency's last one."""
    return rates.sudden_moves(clean_quotes(spark, sf_dir), skip_missing(spark, sf_dir), max_move)


# ---------------------------------------------------------------- scalar functions


def parse_date_dayfirst(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = table(spark, sf_dir, "rate_lines").where(F.col("dtReferencia").isNotNull())
    parsed = P.date_dayfirst(F.col("dtReferencia"))
    valid = F.when(~P.is_missing("dtReferencia"), parsed.isNotNull())
    return lines.select("fetch_id", "line_no", "dtReferencia", parsed.alias("parsed"), valid.alias("valid"))


def parse_date_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = table(spark, sf_dir, "rate_lines")
    return lines.select("fetch_id", "line_no", P.date_fixed(F.col("dtReferencia")).alias("parsed"))


def reformat_run_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    names = table(spark, sf_dir, "rate_fetches").select("file_name").distinct()
    compact = F.substring("file_name", 1, 8)
    return names.select("file_name", compact.alias("compact"), X.reformat_compact(compact).alias("iso_date"))


def truncate_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "rate_fetches").select("fetch_id", F.to_date("fetched_at").alias("fetched_date"))


def replace_decimal_comma(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = table(spark, sf_dir, "rate_lines")
    return lines.select("fetch_id", "line_no", *[P.decimal_comma(c).alias(c) for c in RATE_FIELDS])


def cast_number_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strict rate conversion: one row per present rate, flagged when invalid."""
    lines = table(spark, sf_dir, "rate_lines")
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("v")) for c in RATE_FIELDS])
    v = F.col("p.v")
    valid = P.rate_strict_valid(v)
    return (
        lines.select("fetch_id", "line_no", F.explode(pairs).alias("p"))
        .where(~P.is_missing(v))
        .select(
            "fetch_id",
            "line_no",
            F.col("p.field").alias("field"),
            F.when(valid, P.rate_lenient(v)).alias("value"),
            valid.alias("valid"),
        )
    )


def cast_number_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = table(spark, sf_dir, "rate_lines")
    return lines.select("fetch_id", "line_no", *[P.rate_lenient(c).alias(c) for c in RATE_FIELDS])


def load_timestamp(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One load time for every row of a run, fixed before the run starts."""
    lines = fetched_lines(spark, sf_dir)
    return lines.select("fetch_id", "line_no", F.lit(as_of).cast("timestamp_ntz").alias("loaded_at"))


def shift_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    fetches = table(spark, sf_dir, "rate_fetches")
    return fetches.select("fetch_id", X.shift_load_time(F.col("fetched_at")).alias("shifted"))


def format_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each fetch's URL from its feed's base URL and compare."""
    fetches = table(spark, sf_dir, "rate_fetches").select("fetch_id", "feed_id", "run_date", "url")
    feeds = table(spark, sf_dir, "rate_feeds").select("feed_id", "base_url")
    j = fetches.join(feeds, "feed_id", "left")
    built = X.download_url(F.col("base_url"), F.col("run_date"))
    return j.select("fetch_id", built.alias("built_url"), (built == F.col("url")).alias("same_url"))


def clip_error_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    fetches = table(spark, sf_dir, "rate_fetches").where(F.col("error").isNotNull())
    return fetches.select("fetch_id", X.msg_error(F.col("error")).alias("dsObservacao"))


# ---------------------------------------------------------------- JSON feeds


def parse_json_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.unique_snapshots(V.inspect_payload(table(spark, sf_dir, "feed_snapshots")))


def validate_volume(spark: SparkSession, sf_dir: str, threshold: int = 1000) -> DataFrame:
    return V.unique_snapshots(V.judge(table(spark, sf_dir, "feed_snapshots"), threshold))


def count_gate(spark: SparkSession, sf_dir: str, threshold: int = 1000) -> DataFrame:
    return V.current_verdicts(validate_volume(spark, sf_dir, threshold))


def volume_incidents(spark: SparkSession, sf_dir: str, threshold: int = 1000) -> DataFrame:
    """When each JSON source began to deliver too few records, and when that ended."""
    return V.incidents(validate_volume(spark, sf_dir, threshold))


def json_records_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.record_keys(V.unique_snapshots(table(spark, sf_dir, "feed_snapshots")))


# ---------------------------------------------------------------- audit log


def file_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.file_history(table(spark, sf_dir, "load_audit"))


def reconcile_store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.reconcile(table(spark, sf_dir, "load_audit"), table(spark, sf_dir, "rate_store"))


def pending_days(spark: SparkSession, sf_dir: str, end: str = DEFAULT_END) -> DataFrame:
    """Feed days a backfill still has to load."""
    cal = D.calendar(table(spark, sf_dir, "rate_feeds"), end).select("feed_id", "run_date")
    done = A.done_days(table(spark, sf_dir, "load_audit"))
    named = cal.withColumn("file_name", X.file_name(F.col("run_date")))
    pending = named.join(
        done, (named["feed_id"] == done["feed_id"]) & (named["file_name"] == done["noArquivo"]), "left_anti"
    )
    fetched = table(spark, sf_dir, "rate_fetches").select("feed_id", "run_date").distinct().withColumn("_f", F.lit(True))
    return pending.join(fetched, ["feed_id", "run_date"], "left").select(
        "feed_id", "run_date", "file_name", F.coalesce("_f", F.lit(False)).alias("has_fetch")
    )


def audit_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number one new audit row per fetched feed day after the log's greatest id."""
    fetches = table(spark, sf_dir, "rate_fetches")
    rows = fetches.groupBy("feed_id", "run_date").agg(F.max("fetched_at").alias("dtExecucao")).select(
        "feed_id", X.file_name(F.col("run_date")).alias("noArquivo"), "dtExecucao"
    )
    numbered = A.with_ids(rows, A.previous_max_id(table(spark, sf_dir, "load_audit")))
    return numbered.select("feed_id", "noArquivo", "dtExecucao", "coControleExecucao")
