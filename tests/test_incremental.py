"""Backfill resumption and the streamed load, against brute-force results."""

import collections
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ratefold.operators.convert import lenient_quotes
from ratefold.plans import backfill as B
from ratefold.schemas import TARGET_COLUMNS
from ratefold.sources import tables
from ratefold.streaming.quotes import FETCH_SCHEMA, StreamLoad, start_stream_load
from ratefold.functions.text import shift_load_time
from tests.inputs import fetch, fetches_df, lines_df, quote, store_df


def day_line(day: str, code: int, rate: str = "1,5") -> str:
    d = dt.date.fromisoformat(day)
    return f"{d:%d/%m/%Y};{code};A;USD;{rate};{rate};1,0;1,0"


def history(spark):
    """Three weeks of one feed: found, missing, failed and corrected days (made up)."""
    fetches, files = [], {}
    fid = 100
    for i in range(12):
        day = (dt.date(2024, 1, 10) + dt.timedelta(days=i)).isoformat()
        nxt = (dt.date(2024, 1, 11) + dt.timedelta(days=i)).isoformat()
        fid += 1
        if i % 5 == 3:
            fetches.append(fetch(fid, 7, day, f"{nxt} 20:00:00", status=404))
            continue
        if i % 7 == 4:
            fetches.append(fetch(fid, 7, day, f"{nxt} 20:00:00", status=503))
            continue
        fetches.append(fetch(fid, 7, day, f"{nxt} 20:00:00"))
        earlier = (dt.date.fromisoformat(day) - dt.timedelta(days=2)).isoformat()
        files[fid] = [day_line(day, 1), day_line(day, 2, "2,5"), day_line(earlier, 3)]
        if i % 4 == 1:  # a corrected copy fetched days later
            fid += 1
            fetches.append(fetch(fid, 7, day, f"{nxt} 23:00:00"))
            files[fid] = [day_line(day, 1, "9,0"), day_line(day, 4)]
    return fetches_df(spark, fetches), lines_df(spark, files)


def seed(spark, root):
    loc = tables.Location(root)
    store = [quote(7, "2024-01-10", 1), quote(7, "2024-01-12", 1), quote(7, "2024-01-12", 1), quote(7, None, 9)]
    tables.seed_target(store_df(spark, store), loc.target)
    tables.seed_audit(spark.createDataFrame([], tables.AUDIT_SCHEMA), loc.audit)
    return loc


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_resumed_backfill_equals_an_uninterrupted_one(spark, scratch):
    fetches, lines = history(spark)
    feeds = spark.createDataFrame([(7, "https://rates.example/7/", dt.date(2024, 1, 10))], "feed_id bigint, base_url string, start_date date")
    one = seed(spark, os.path.join(scratch, "one"))
    full = B.backfill(spark, feeds, fetches, lines, one, "2024-01-21", "2024-01-22 20:00:00", run_id="r")
    two = seed(spark, os.path.join(scratch, "two"))
    try:
        B.backfill(spark, feeds, fetches, lines, two, "2024-01-21", "2024-01-22 20:00:00", run_id="r", parts=3, stop_after_parts=1)
        raise AssertionError("the first attempt should stop")
    except B.StopRequested:
        pass
    resumed = B.backfill(spark, feeds, fetches, lines, two, "2024-01-21", "2024-01-22 20:00:00", run_id="r", parts=3)
    assert bag(resumed) == bag(full)
    assert bag(tables.read_target(spark, two.target)) == bag(tables.read_target(spark, one.target))
    a1, a2 = tables.read_audit(spark, one.audit), tables.read_audit(spark, two.audit)
    assert a2.count() == a1.count() == full.count()
    assert bag(a2.select("noArquivo", "dsObservacao")) == bag(a1.select("noArquivo", "dsObservacao"))
    # A second run with no new input loads only the failed days again.
    again = B.backfill(spark, feeds, fetches, lines, one, "2024-01-21", "2024-01-22 20:00:00", run_id="r2")
    assert {r["outcome"] for r in again.collect()} <= {"failed"}


def sequential(spark, store_rows, fetches, lines):
    """Apply every valid found file one at a time in (fetched_at, fetch_id) order."""
    conv = lenient_quotes(
        lines.join(fetches.select("fetch_id", "fetched_at"), "fetch_id"),
        ["fetch_id", "fetched_at"],
        shift_load_time(F.col("fetched_at")),
    )
    rows_by_fetch = collections.defaultdict(list)
    for r in conv.collect():
        d = r.asDict()
        rows_by_fetch[d["fetch_id"]].append(tuple([7] + [d[c] for c in TARGET_COLUMNS[1:]]))
    target = list(store_rows)
    for f in sorted(fetches.where("status = 200").collect(), key=lambda r: (r["fetched_at"], r["fetch_id"])):
        target = [t for t in target if not (t[0] == f["feed_id"] and t[2] == f["run_date"])]
        target += rows_by_fetch.get(f["fetch_id"], [])
    return collections.Counter(target)


def test_stream_load_is_order_independent(spark, scratch):
    fetches, lines = history(spark)
    store = [quote(7, "2024-01-10", 1), quote(7, "2024-01-14", 2), quote(7, None, 9)]
    expected = sequential(spark, store, fetches, lines)
    src = os.path.join(scratch, "fetch_log")
    rows = fetches.collect()
    random.Random(4).shuffle(rows)
    for k in range(0, len(rows), 3):
        spark.createDataFrame(rows[k : k + 3], FETCH_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"b{k:03d}"))
    load = StreamLoad(spark, os.path.join(scratch, "stream"), lines)
    load.seed(store_df(spark, store))
    start_stream_load(spark, os.path.join(src, "*"), load, os.path.join(scratch, "ckpt")).awaitTermination()
    assert bag(tables.read_target(spark, load.loc.target)) == expected
    assert tables.read_audit(spark, load.loc.audit).count() == len(rows)


def test_a_backlog_of_small_files_is_one_micro_batch(spark, scratch):
    days = ["2024-01-10", "2024-01-11", "2024-01-12"]
    for k, day in enumerate(days):
        spark.createDataFrame(fetches_df(spark, [fetch(k, 7, day, "2024-01-20 20:00:00")]).collect(), FETCH_SCHEMA).write.parquet(f"{scratch}/log/{k}")
    lines = lines_df(spark, {k: [day_line(day, 4)] for k, day in enumerate(days)})
    load = StreamLoad(spark, f"{scratch}/backlog", lines)
    load.seed(store_df(spark, [quote(7, "2024-01-10", 1)]))
    start_stream_load(spark, f"{scratch}/log/*", load, f"{scratch}/ckpt", bytes_per_batch=1 << 20).awaitTermination()
    assert os.listdir(f"{load.root}/batches") == ["00000000"]
    assert bag(tables.read_target(spark, load.loc.target).select("dtReferencia", "coMoeda")) == {(dt.date.fromisoformat(day), 4): 1 for day in days}


def test_a_micro_batch_reads_only_the_dates_it_touches(spark, scratch):
    """A replayed batch changes nothing, and an untouched date keeps its files."""
    store = [quote(7, "2024-01-10", 1), quote(7, "2024-03-01", 2), quote(7, None, 9)]
    fetches = fetches_df(spark, [fetch(1, 7, "2024-01-10", "2024-01-11 20:00:00"), fetch(2, 7, "2024-01-10", "2024-01-11 09:00:00")])
    lines = lines_df(spark, {1: [day_line("2024-01-10", 4), day_line("2024-01-09", 5)], 2: [day_line("2024-01-10", 6), ";7;A;USD;1,0;1,0;1,0;1,0"]})
    load = StreamLoad(spark, os.path.join(scratch, "bounded"), lines)
    load.seed(store_df(spark, store))

    def files(day):
        return set(os.listdir(os.path.join(load.loc.target, f"dtReferencia={day}")))

    untouched = files("2024-03-01")
    touched = load.stored_rows({dt.date(2024, 1, 10)})
    assert {os.path.basename(os.path.dirname(f)) for f in touched.inputFiles()} >= {"dtReferencia=2024-01-10"}
    assert "PartitionFilters: [isnotnull(dtReferencia" in touched._jdf.queryExecution().toString()
    load.process(fetches.where("fetch_id = 1"), 0)
    load.process(fetches.where("fetch_id = 2"), 1)  # fetched earlier, arrives later
    once = bag(tables.read_target(spark, load.loc.target))
    assert once == sequential(spark, store, fetches, lines)
    load.batch_dir = lambda batch_id: os.path.join(scratch, f"replayed-{batch_id}")
    load.process(fetches.where("fetch_id = 2"), 1)  # as after a stop before the batch was marked as done
    assert bag(tables.read_target(spark, load.loc.target)) == once
    assert files("2024-03-01") == untouched
