"""Replacing a day: the load scenarios of one feed day, lenient profile."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratefold.operators.replace import new_partitions
from ratefold.plans.loads import load_quotes
from ratefold.sources import tables
from tests.inputs import EDGE_LINES, fetch, fetches_df, lines_df, quote, store_df

D12, D15 = dt.date(2024, 1, 12), dt.date(2024, 1, 15)


def seeded(spark, scratch):
    loc = tables.Location(os.path.join(scratch, "deploy"))
    start = [quote(7, "2024-01-12", 1), quote(7, "2024-01-12", 2)] + [quote(7, "2024-01-15", c) for c in (3, 4, 5)]
    tables.seed_target(store_df(spark, start), loc.target)
    tables.ensure_tables(spark, loc.target, loc.audit)
    return loc


def run(spark, loc, line_idx, status=200, fetch_id=1):
    f = fetches_df(spark, [fetch(fetch_id, 7, "2024-01-15", "2024-01-16 20:00:00", status=status)])
    lines = lines_df(spark, {fetch_id: [EDGE_LINES[i - 1] for i in line_idx]} if status == 200 else {})
    if status != 200:
        lines = lines.limit(0)
    return load_quotes(spark, f, lines, loc, profile="lenient", as_of="2024-01-16 20:00:00")


def counts(spark, loc):
    t = tables.read_target(spark, loc.target)
    by = {r["dtReferencia"]: r["count"] for r in t.groupBy("dtReferencia").count().collect()}
    return by.get(D12, 0), by.get(D15, 0), by.get(None, 0)


def last_message(spark, loc):
    a = tables.read_audit(spark, loc.audit)
    return a.orderBy(F.col("coControleExecucao").desc()).first()["dsObservacao"]


@pytest.mark.parametrize(
    "line_idx, runs, expected, message",
    [
        ([1, 2, 4, 5], 1, (2, 4, 0), "3 registros deletados, 4 carregados"),
        ([1, 2, 4, 5], 2, (2, 4, 0), "4 registros deletados, 4 carregados"),
        ([1, 6], 1, (3, 1, 0), "3 registros deletados, 2 carregados"),
        ([1, 9], 2, (2, 1, 2), "1 registros deletados, 2 carregados"),
        ([], 1, (2, 0, 0), "3 registros deletados, 0 carregados"),
    ],
)
def test_found_file_replaces_the_day(spark, scratch, line_idx, runs, expected, message):
    loc = seeded(spark, scratch)
    for k in range(runs):
        run(spark, loc, line_idx, fetch_id=k + 1)
    assert counts(spark, loc) == expected
    assert last_message(spark, loc) == message


def test_missing_file_changes_nothing(spark, scratch):
    loc = seeded(spark, scratch)
    out = run(spark, loc, [], status=404).first()
    assert out["outcome"] == "missing"
    assert counts(spark, loc) == (2, 3, 0)
    assert last_message(spark, loc) == "Arquivo não encontrado no Banco Central"


def test_rejected_batch_leaves_target_unchanged(spark, scratch):
    loc = seeded(spark, scratch)
    out = run(spark, loc, [1, 11]).first()
    assert out["outcome"] == "failed" and out["n_violations"] == 1
    assert counts(spark, loc) == (2, 3, 0)
    assert last_message(spark, loc).startswith("Erro ao carregar: ")


def test_server_error_is_audited_with_its_status(spark, scratch):
    loc = seeded(spark, scratch)
    run(spark, loc, [], status=500)
    msg = last_message(spark, loc)
    assert msg.startswith("Erro ao carregar: ") and "500" in msg and len(msg) <= 200


def test_audit_ids_increase_over_runs(spark, scratch):
    loc = seeded(spark, scratch)
    run(spark, loc, [1], fetch_id=1)
    first = tables.read_audit(spark, loc.audit).first()["coControleExecucao"]
    run(spark, loc, [1], fetch_id=2)
    ids = [r[0] for r in tables.read_audit(spark, loc.audit).select("coControleExecucao").collect()]
    assert len(ids) == len(set(ids)) == 2 and max(ids) > first == min(ids)


def test_stopped_publish_is_repaired_by_running_again(spark, scratch):
    from ratefold.plans import loads

    loc = seeded(spark, scratch)
    f = fetches_df(spark, [fetch(1, 7, "2024-01-15", "2024-01-16 20:00:00")])
    lines = lines_df(spark, {1: [EDGE_LINES[0], EDGE_LINES[5]]})
    part = loads.Part(loc.run_dir("r1"))
    days = lambda: loads.logged_days(spark, f, lines, loc, None)
    loads.plan(spark, part, *days(), loc, "lenient", "2024-01-16 20:00:00")
    # The run stops after planning; running the part again commits it once.
    loads.run_part(spark, part, days, loc, "lenient", "2024-01-16 20:00:00")
    loads.run_part(spark, part, days, loc, "lenient", "2024-01-16 20:00:00")
    assert counts(spark, loc) == (3, 1, 0)
    assert tables.read_audit(spark, loc.audit).count() == 1


def test_replacing_a_day_reads_only_touched_folders(spark, scratch, capsys):
    target, day = f"{scratch}/target", dt.date(2025, 3, 4)
    rows = spark.range(400).selectExpr("id feed_id", "if(id = 9, null, date_add(date'2025-03-01', cast(id % 30 as int))) dtReferencia")
    tables.seed_target(tables.with_defaults(rows, {}), target)
    current = tables.read_target(spark, target)
    days = spark.createDataFrame([(3, day)], "feed_id bigint, run_date date")
    new = new_partitions(current, days, current.where("false"))
    assert {r.dtReferencia for r in new.select("dtReferencia").collect()} == {day}
    new.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("2025-03-04" in line for line in filters)
    undated = current.where("dtReferencia is null").select("*")
    assert new_partitions(current, days, undated).where("dtReferencia is null").count() == 2
