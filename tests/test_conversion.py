"""Lenient and strict conversion of the edge-case lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ratefold.functions.parsing import date_dayfirst, date_fixed
from ratefold.operators.checked import checked_quotes
from ratefold.operators.contract import violations
from ratefold.operators.convert import lenient_quotes, strict_quotes
from ratefold.sources import files
from tests.inputs import EDGE_LINES, fetch, fetches_df, lines_df


def edge(spark, lines=EDGE_LINES):
    f = fetches_df(spark, [fetch(1, 7, "2024-01-15", "2024-01-16 20:00:00", line_end="CRLF")])
    return f, lines_df(spark, {1: lines})


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_lenient_keeps_every_line_with_nulls(spark):
    f, lines = edge(spark)
    out = by_line(lenient_quotes(lines, ["fetch_id", "line_no"]))
    assert len(out) == 14
    assert out[2]["coMoeda"] == 5 and out[2]["noMoeda"] == "AÇO"
    assert out[3]["parVenda"] is None
    assert out[6]["dtReferencia"] == dt.date(2024, 1, 12)
    assert out[7]["txCompra"] == Decimal("1234.56789012")
    assert out[7]["txVenda"] == Decimal("0.00000001")
    assert out[7]["parCompra"] == Decimal("9999999.99999999")
    assert out[8]["txCompra"] is None
    assert out[9]["dtReferencia"] is None
    assert out[12]["txCompra"] is None
    assert out[13]["noMoeda"] is None and out[13]["parVenda"] is None
    assert out[14]["noMoeda"] == "NA"


def test_contract_rules_of_edge_lines(spark):
    _, lines = edge(spark)
    got = {(r["line_no"], r["rule"]) for r in violations(lines, ["line_no"]).collect()}
    assert got == {(10, "coMoeda_null"), (11, "noMoeda_length"), (12, "txCompra_range")}


def test_strict_drops_incomplete_rows_of_a_good_file(spark):
    good = [EDGE_LINES[i] for i in (0, 1, 2, 3, 4, 5, 6, 9, 12, 13)]
    _, lines = edge(spark, good)
    out = strict_quotes(lines, ["fetch_id", "line_no"])
    # Lines with a missing value (empty rate, empty code, short line, NA) go.
    assert sorted(r["line_no"] for r in out.collect()) == [1, 2, 4, 5, 6, 7]


def test_strict_rejects_whole_file_on_a_malformed_field(spark):
    for bad in (7, 8, 11):  # thousands separator, impossible date, too large
        lines_ = [EDGE_LINES[0], EDGE_LINES[bad]]
        _, lines = edge(spark, lines_)
        assert strict_quotes(lines, ["fetch_id", "line_no"]).count() == 0


def test_scanned_file_matches_logged_lines(spark):
    f, lines = edge(spark)
    payload = files.replay_fetches(f, lines)
    scan = files.scan_typed(payload, ["fetch_id"])
    direct = lenient_quotes(lines, ["fetch_id", "line_no"]).collect()
    via_file = lenient_quotes(scan, ["fetch_id", "line_no"]).collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, via_file))


def test_code_needs_ascii_digits(spark):
    lines = ["15/01/2024;+5;A;USD;1;1;1;1", "15/01/2024;٣;A;USD;1;1;1;1", "15/01/2024;0007;A;USD;1;1;1;1"]
    f, ls = edge(spark, lines)
    scan = files.scan_typed(files.replay_fetches(f, ls), ["fetch_id"])
    assert [r["coMoeda"] for r in scan.orderBy("line_no").collect()] == [None, None, 7]
    assert [r["coMoeda"] for r in lenient_quotes(ls, ["line_no"]).orderBy("line_no").collect()] == [None, None, 7]


def test_broken_rules_are_counted_in_generated_code(spark):
    """Spark interprets lambdas, and what they read is parsed once more for each rule."""
    _, lines = edge(spark)
    counted = checked_quotes(lines, ["line_no"], "lenient").select("line_no", "broken")
    assert "lambda" not in counted._jdf.queryExecution().optimizedPlan().toString()
    broken = {r["line_no"]: r["count"] for r in violations(lines, ["line_no"]).groupBy("line_no").count().collect()}
    assert broken and {n: r["broken"] for n, r in by_line(counted).items() if r["broken"]} == broken


def test_only_real_dates_are_read(spark):
    texts = ["29/02/2024", "29/02/2023", "31/04/2024", "00/01/2024", "1/3/2024", "2024-01-15", "01/01/2024\n", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    read = rows.orderBy("n").select(date_fixed("text").alias("fixed"), date_dayfirst("text").alias("dayfirst")).collect()
    assert [r.fixed for r in read] == [dt.date(2024, 2, 29), *[None] * 7]
    assert [r.dayfirst for r in read] == [dt.date(2024, 2, 29), None, None, None, dt.date(2024, 3, 1), None, None, None]
