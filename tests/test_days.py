"""Loads from folders, corrections, versions and rates, on a few made-up rows."""

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

from ratefold.operators import quality, rates
from ratefold.plans import jobs, pipelines
from ratefold.plans.corrections import reload_corrected
from ratefold.plans.loads import load_files
from ratefold.schemas import AUDIT_SCHEMA
from ratefold.sources import files, tables
from tests.inputs import EDGE_LINES, fetch, fetches_df, lines_df, quote, store_df

NOON = "2024-01-16 12:00:00"


def line(day: str, code: int, rate: str = "1,0", symbol: str = "USD") -> str:
    return f"{dt.date.fromisoformat(day):%d/%m/%Y};{code};A;{symbol};{rate};{rate};{rate};{rate}"


def bag(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write("".join(text + end for text in lines).encode("latin-1"))


@pytest.mark.parametrize("profile", ["strict", "lenient"])
def test_files_in_a_folder_replace_their_days(spark, scratch, profile):
    folder, loc = f"{scratch}/published", tables.Location(f"{scratch}/deploy")
    kept = [quote(7, "2024-01-14", 1), quote(7, None, 1), quote(9, "2024-01-15", 1), quote(8, "2024-01-15", 3)]
    tables.seed_target(store_df(spark, [quote(7, "2024-01-15", 5), quote(7, "2024-01-15", 5), quote(7, "2024-01-16", 5), *kept]), loc.target)
    write(folder, "7/20240115.csv", [line("2024-01-15", 1, symbol="AÇO"), line("2024-01-12", 2)], "\r\n")
    write(folder, "7/20240116.csv", [])  # found, and empty
    write(folder, "8/20240115.csv", [line("2024-01-15", 1), line("2024-01-15", 2, "10000000,0")])  # refused
    write(folder, "8/20241315.csv", [line("2024-01-15", 4)])  # no date
    write(folder, "8/notes.csv", ["read me"])
    out = {(r.feed_id, r.run_date.day): (r.outcome, r.lines, r.deleted, r.loaded) for r in load_files(spark, folder, loc, profile, NOON).collect()}
    assert out == {(7, 15): ("loaded", 2, 2, 2), (7, 16): ("loaded", 0, 1, 0), (8, 15): ("failed", 2, None, None)}
    target = tables.read_target(spark, loc.target)
    new = {(7, 1, dt.date(2024, 1, 15), "AÇO"): 1, (7, 2, dt.date(2024, 1, 12), "USD"): 1}
    assert bag(target, "feed_id", "coMoeda", "dtReferencia", "noMoeda") == collections.Counter(new | {(q[0], q[1], q[2], q[5]): 1 for q in kept})
    assert tables.read_audit(spark, loc.audit).count() == 3


def test_tasks_find_day_files_at_any_depth(spark, scratch):
    folder = f"{scratch}/published"
    for name in ("7/20240115.csv", "new/7/20240115.csv", "new/deep/8/20240116.csv", "_temporary/9/20240117.csv", "8/notes.csv"):
        write(folder, name, [name])
    write(folder, "9/20240118.csv", [])
    days = tables.write_staging(files.day_files(spark, f"file://{folder}", f"{scratch}/folders"), f"{scratch}/days")
    found = {(r.feed_id, r.run_date.day): bytes(r.content) for r in files.file_payloads(f"file://{folder}", days).collect()}
    assert found == {(7, 15): b"new/7/20240115.csv\n", (8, 16): b"new/deep/8/20240116.csv\n", (9, 18): b""}


def test_a_landing_stopped_half_way_loses_nothing(spark, scratch):
    landing = f"{scratch}/landing"
    log = [fetch(k, k % 3, f"2024-01-{10 + k // 3:02d}", f"2024-01-20 20:{k:02d}:00") for k in range(12)]
    payloads = files.replay_fetches(fetches_df(spark, log), lines_df(spark, {k: EDGE_LINES[: k % 4] for k in range(12)}))
    files.land_payloads(payloads.where("fetch_id < 4"), landing)
    # A stopped job has put some of its files in place and left others in its temporary folder.
    files.land_payloads(payloads.where("fetch_id in (4, 7, 9)"), landing)
    write(landing, "batch=stopped/_temporary/0/task_1/month=2024-01-01/part-0.parquet", ["unfinished"])
    for _ in range(2):
        files.land_payloads(payloads, landing)
        landed = {r.fetch_id: bytes(r.content) for r in files.read_landed(spark, landing).collect()}
        assert landed == {r.fetch_id: bytes(r.content) for r in payloads.collect()}
    assert files.landed_copies(spark, landing).count() == 12


def test_only_days_that_differ_from_the_latest_files_are_reloaded(spark, scratch):
    loc = tables.Location(f"{scratch}/deploy")
    same, other = quote(7, "2024-01-10", 1), quote(7, "2024-01-12", 1)
    store = [same, quote(7, "2024-01-11", 1), quote(7, "2024-01-11", 1), other, quote(7, None, 4), quote(7, "2024-01-13", 1)]
    tables.seed_target(store_df(spark, store), loc.target)
    tables.seed_audit(spark.createDataFrame([(5, 7, dt.datetime(2024, 1, 12), "20240111.csv", "Sucesso: 2 registros carregados")], AUDIT_SCHEMA), loc.audit)
    days = ["2024-01-10", "2024-01-11", "2024-01-12", "2024-01-14", "2024-01-13"]
    log = fetches_df(spark, [fetch(k, 7, day, "2024-01-20 20:00:00") for k, day in enumerate(days)])
    own = {0: [line(days[0], 1)], 1: [line(days[1], 1)], 2: [line(days[2], 1), line(days[2], 2, symbol="LONG")], 3: [line(days[3], 1)]}
    own[4] = [line(days[4], 1), line("2024-01-10", 1)]  # another file's quote for a stored day
    found = reload_corrected(spark, log, lines_df(spark, own), loc, NOON, run_id="a")
    assert bag(found, "run_date", "fetch_id", "only_stored", "only_files") == {(dt.date(2024, 1, 11), 1, 1, 0): 1, (dt.date(2024, 1, 10), 0, 0, 1): 1}
    by_date = bag(tables.read_target(spark, loc.target), "dtReferencia")
    assert by_date == {(dt.date(2024, 1, 10),): 2, (dt.date(2024, 1, 11),): 1, (dt.date(2024, 1, 12),): 1, (dt.date(2024, 1, 13),): 1, (None,): 1}
    assert tables.read_audit(spark, loc.audit).count() == 3
    assert reload_corrected(spark, log, lines_df(spark, own), loc, NOON, run_id="a").count() == 2  # the same run, already done
    assert reload_corrected(spark, log, lines_df(spark, own), loc, NOON).count() == 0
    assert tables.read_audit(spark, loc.audit).count() == 3


def test_a_version_ends_when_a_file_changes_or_lacks_the_currency(spark):
    day = "2024-01-15"
    own = [["1,0"], ["1,0"], ["2,0"], [], ["2,0"], ["1,0", "2,0"], ["2,0"]]
    log = fetches_df(spark, [fetch(k, 7, day, f"2024-01-16 {k + 10}:00:00") for k in range(7)] + [fetch(9, 7, day, "2024-01-16 12:30:00", status=500)])
    quotes = rates_of(spark, {k: [line(day, 1, rate) for rate in found] + [line("2024-01-14", 2)] for k, found in enumerate(own)})
    found = rates.quote_versions(quotes, log).orderBy("version").collect()
    hours = [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, int(r.txCompra)) for r in found]
    assert hours == [(1, 10, 12, 1), (2, 12, 13, 2), (3, 14, None, 2)]


def rates_of(spark, logged):
    from ratefold.operators.convert import lenient_quotes

    return lenient_quotes(lines_df(spark, logged), ["fetch_id", "line_no"])


def test_daily_rates_carry_the_last_quote_forward(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    store = [quote(7, "2023-12-20", 1, rate="1"), quote(7, "2024-01-03", 1, rate="2", loaded=late), quote(7, "2024-01-03", 1, rate="9", loaded=early)]
    store += [quote(7, "2024-01-03", 1, rate="10"), quote(7, None, 1, rate="5"), quote(7, "2024-01-04", 2, rate="3"), quote(7, "2024-02-01", 3)]
    got = {(r.coMoeda, r.day.day): (r.quote_date, int(r.txVenda)) for r in rates.daily_rates(store_df(spark, store * 2), "2024-01-02", "2024-01-05").collect()}
    old, new, other = (dt.date(2023, 12, 20), 1), (dt.date(2024, 1, 3), 2), (dt.date(2024, 1, 4), 3)
    assert got == {(1, 2): old, (1, 3): new, (1, 4): new, (1, 5): new, (2, 4): other, (2, 5): other}
    months = {(r.coMoeda, r.month.month): (r.days, r.avg_txVenda, int(r.closing_txVenda)) for r in rates.monthly_rates(store_df(spark, store)).collect()}
    assert months == {(1, 12): (1, 1.0, 1), (1, 1): (1, 2.0, 2), (2, 1): (1, 3.0, 3), (3, 2): (1, 1.0, 1)}
    payments = spark.createDataFrame([(1, dt.date(2024, 1, 3), 10.0, 7, 1), (1, dt.date(2024, 1, 3), 10.0, 7, 1), (2, dt.date(2023, 1, 1), 1.0, 7, 1), (3, dt.date(2024, 1, 9), None, 7, 2), (4, dt.date(2024, 1, 9), 1.0, None, None)], "id int, day date, amount double, feed_id bigint, coMoeda int")
    assert bag(rates.convert_amounts(payments, store_df(spark, store)), "id", "quote_date", "converted") == {(1, dt.date(2024, 1, 3), 20.0): 2, (2, None, None): 1, (3, dt.date(2024, 1, 4), None): 1, (4, None, None): 1}


def test_a_move_of_just_the_limit_is_not_flagged(spark):
    days = ["2024-01-10", "2024-01-11", "2024-01-15", "2024-01-16"]
    log = fetches_df(spark, [fetch(k, 7, day, "2024-01-20 20:00:00") for k, day in enumerate(days)])
    own = {k: [line(day, 1, rate)] for k, (day, rate) in enumerate(zip(days, ["1,0", "1,02", "0,9", "0,9"], strict=True))}
    found = rates.sudden_moves(rates_of(spark, own), log, 0.02).collect()
    assert [(r.run_date.day, r.previous_date.day, r.txVenda, r.previous_txVenda) for r in found] == [(15, 11, Decimal("0.9"), Decimal("1.02"))]


def test_shares_are_counted_at_their_own_level(spark):
    log = [fetch(1, 7, "2024-01-10", "2024-01-11 20:00:00"), fetch(2, 7, "2024-01-10", "2024-01-15 20:00:00"), fetch(3, 7, "2024-01-11", "2024-01-12 20:00:00", status=404)]
    log += [fetch(4, 7, "2024-01-12", "2024-01-12 20:00:00"), fetch(5, 7, "2024-02-01", "2024-02-02 20:00:00", status=503)]
    own = {1: [line("2024-01-10", 1)] * 3, 2: [line("2024-01-10", 1), "10/01/2024;2;A", line("2024-01-10", 3, "x")]}
    found = {r.month.month: tuple(r)[2:] for r in quality.feed_quality(fetches_df(spark, log), lines_df(spark, own)).collect()}
    assert found[1] == (3, pytest.approx(2 / 3), 3, pytest.approx(1 / 3), pytest.approx(1 / 3), 6, pytest.approx(1 / 6))
    assert found[2] == (1, 0.0, 0, None, None, 0, None)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder of source tables: two feeds, three days (made up)."""
    folder = str(tmp_path_factory.mktemp("tables"))
    log = [fetch(1, 7, "2025-03-14", "2025-03-15 20:00:00"), fetch(2, 8, "2025-03-14", "2025-03-15 20:10:00", status=404), fetch(3, 7, "2025-06-09", "2025-06-10 20:00:00")]
    log += [fetch(4, 7, "2025-06-10", "2025-06-11 20:05:00"), fetch(5, 8, "2025-06-10", "2025-06-11 20:05:00", status=503), fetch(6, 9, "2025-06-10", "2025-06-11 20:05:00")]
    own = {1: [line("2025-03-14", 1), "14/03/2025;2;A"], 3: [line("2025-06-09", 1)], 4: [line("2025-06-10", 1), line("2025-06-10", 2)], 6: [line("2025-06-10", 1, symbol="LONG")]}
    store = [quote(7, "2025-03-14", 1), quote(8, "2025-03-14", 1), quote(7, None, 1), quote(7, "2025-06-10", 5), quote(7, "2025-06-10", 5)]
    rows = {"rate_fetches": fetches_df(spark, log), "rate_lines": lines_df(spark, own), "rate_store": store_df(spark, store), "load_audit": spark.createDataFrame([], AUDIT_SCHEMA)}
    for name, frame in rows.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_jobs_on_stored_tables(spark, small):
    store = spark.read.parquet(f"{small}/rate_store.parquet")
    date = "dtReferencia"
    stored = bag(store, "feed_id", "coMoeda", date)
    assert jobs.parquet_scan(spark, small).schema == store.schema and bag(jobs.parquet_scan(spark, small), *store.columns) == bag(store, *store.columns)
    clean = collections.Counter({(7, 1, dt.date(2025, 3, 14)): 1, (7, 1, dt.date(2025, 6, 9)): 1, (7, 1, dt.date(2025, 6, 10)): 1, (7, 2, dt.date(2025, 6, 10)): 1, (9, 1, dt.date(2025, 6, 10)): 1})
    assert bag(jobs.table_append(spark, small), "feed_id", "coMoeda", date) == stored + clean
    staged = clean + collections.Counter({(7, 2, dt.date(2025, 3, 14)): 1})
    assert bag(jobs.staging_overwrite(spark, small), "feed_id", "coMoeda", date) == staged
    assert bag(jobs.insert_from_staging(spark, small), "feed_id", "coMoeda", date) == stored + staged
    defaults = jobs.column_defaults(spark, small)
    assert bag(defaults, "feed_id", "coMoeda", date, "txVenda", "dtExecucaoDag") == {(f, c, dt.date(2026, 1, 15), None, None): n for (f, c), n in bag(jobs.clean_quotes(spark, small), "feed_id", "coMoeda").items()}


def test_loads_of_single_days(spark, small):
    left = pipelines.delete_day(spark, small)
    assert bag(left, "feed_id", "dtReferencia") == {(7, None): 1, (7, dt.date(2025, 6, 10)): 2}
    latest = pipelines.load_latest_day(spark, small)
    assert bag(latest, "feed_id", "file_name", "outcome", "deleted", "loaded") == {(7, "20250610.csv", "loaded", 2, 2): 1, (8, "20250610.csv", "failed", None, None): 1, (9, "20250610.csv", "failed", None, None): 1}
    assert bag(pipelines.audit_missing(spark, small), "feed_id", "noArquivo") == {(8, "20250314.csv"): 1}
