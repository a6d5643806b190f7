"""Volume gate and JSON payload inspection."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ratefold.operators import volume as V
from ratefold.plans.records import PUBLISHED_SCHEMA, publish_valid
from ratefold.streaming.gate import SNAPSHOT_SCHEMA, run_gate


def snapshots(spark, bodies):
    """Snapshot rows around made-up bodies; URLs and records are invented."""
    t0 = dt.datetime(2025, 4, 24, 0, 30)
    rows = [(i + 1, 9, "https://feed.example/records.json", t0 + dt.timedelta(hours=i), 200, "application/json", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def records(n):
    return json.dumps([{"record_id": str(i), "v": i} for i in range(n)])


def test_threshold_is_inclusive_and_non_arrays_are_errors(spark):
    bodies = [records(999), records(1000), "[]", '[{"a":"1"},{"b":"2"},{}]', '{"error": true}', "<html>down</html>", None]
    got = {r["snapshot_id"]: (r["n"], r["verdict"], r["message"]) for r in V.judge(snapshots(spark, bodies)).collect()}
    assert got[1] == (999, "nvalido", "Quantidade não OK")
    assert got[2] == (1000, "valido", "Quantidade OK")
    assert got[3] == (0, "nvalido", "Quantidade não OK")
    assert got[4] == (3, "nvalido", "Quantidade não OK")
    assert got[5] == got[6] == got[7] == (None, "error", None)


def test_only_a_whole_array_counts(spark):
    bodies = ['[{"a":1,"a":2}]', ' [1, null, "x", {}, [2]] \n', "[1] x", "[1][2]", "[1],[2]", "[1]] , [[2]", "[{'a':1}]", "[NaN]", "null", "", "[1,]"]
    got = {r["snapshot_id"]: r["n"] for r in V.judge(snapshots(spark, bodies)).collect()}
    assert got == {1: 1, 2: 5} | dict.fromkeys(range(3, 12))
    assert [r["keys"] for r in V.record_keys(snapshots(spark, bodies[:1])).collect()] == [["a"]]


def test_the_last_valid_snapshot_stays_published(spark, scratch):
    odd = ['{"a": 1, "a": 2}', '"x, ]\\""', "null", "1.10000000000000000000000000000000000000000001e5", "9" * 5000, '[ {"é": "\\u00e9"} ]']
    first, good, low, new = "[1, 2]", "[" + " ,\n".join(odd) + "]", "[1]", "[5, 6, 7]"
    published = f"{scratch}/published"

    def publish(bodies):
        rows = snapshots(spark, bodies)
        publish_valid(rows.union(rows), published, threshold=2)
        stored = spark.read.schema(PUBLISHED_SCHEMA).parquet(published).orderBy("record_no").collect()
        return {r["snapshot_id"] for r in stored}, [r["record"] for r in stored]

    assert publish([first, good, low, "<html/>"]) == ({2}, odd)
    assert publish([first, good, low]) == ({2}, odd)
    assert publish([first, good, low, low, new]) == ({5}, ["5", "6", "7"])


def test_record_keys_are_sorted_and_objects_only(spark):
    body = json.dumps([{"b": 1, "a": {"x": 1}}, {}, 5, "{\"q\": 1}", {"é": 1, "z": None}])
    got = {r["record_no"]: r["keys"] for r in V.record_keys(snapshots(spark, [body])).collect()}
    assert got == {1: ["a", "b"], 2: [], 3: None, 4: None, 5: ["z", "é"]}


def test_latest_snapshot_decides_the_source(spark):
    cur = V.current_verdicts(V.judge(snapshots(spark, [records(1000), "[]"]))).first()
    assert (cur["snapshot_id"], cur["verdict"]) == (2, "nvalido")


def test_stream_judges_each_snapshot_once_and_restarts(spark, scratch):
    src = os.path.join(scratch, "incoming")
    df = snapshots(spark, [records(1000), "[]", "<html/>"])
    df.where("snapshot_id <= 2").write.parquet(os.path.join(src, "a"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_gate(spark, os.path.join(src, "*"), sink, ckpt)
    # A repeated delivery of snapshot 2 and a new snapshot 3 arrive later.
    df.where("snapshot_id >= 2").write.parquet(os.path.join(src, "b"))
    out = run_gate(spark, os.path.join(src, "*"), sink, ckpt)
    got = sorted((r["snapshot_id"], r["verdict"]) for r in out.collect())
    assert got == [(1, "valido"), (2, "nvalido"), (3, "error")]


def test_only_a_whole_body_counts_as_an_array(spark):
    bodies = {"[1,2] xyz": None, '[{"a":1}]}': None, "['a']": None, "[1]]": None, "[1],[2]": None, "{}": None, " [1, 2]\n": 2, "[]": 0, '["]", {"b": [1]}]': 2}
    rows = spark.createDataFrame([(body,) for body in bodies], "body string")
    found = {r.body: r.n for r in rows.select("body", V.array_length(F.col("body")).alias("n")).collect()}
    assert found == bodies


def test_incidents_span_months_and_ignore_delivery_order(spark):
    """Verdicts are made up: v is valid, l too few records, e an error; one snapshot a day from 25 January."""
    rows = []
    for source, verdicts in ((1, "llvvelvvvvvl"), (2, "vvv"), (3, "vvveeeeeeevvl")):
        for day, v in enumerate(verdicts):
            verdict, n = {"v": ("valido", 2000), "l": ("nvalido", day), "e": ("error", None)}[v]
            rows.append((source * 100 + day, source, dt.datetime(2025, 1, 25) + dt.timedelta(days=day), n, verdict))
    judged = spark.createDataFrame(rows[::-1], "snapshot_id bigint, source_id bigint, fetched_at timestamp_ntz, n bigint, verdict string")
    day = lambda k: dt.datetime(2025, 1, 25) + dt.timedelta(days=k)
    assert sorted(tuple(r) for r in V.incidents(judged).collect()) == [
        (1, 100, day(0), day(2), 2, 0, 0),
        (1, 104, day(4), day(6), 2, 1, 5),
        (1, 111, day(11), None, 1, 0, 11),
        (3, 303, day(3), day(10), 7, 7, None),
        (3, 312, day(12), None, 1, 0, 12),
    ]
