"""Payload bytes, landing and scans of files on storage."""

import os

from pyspark.sql import functions as F

from ratefold.sources import files
from tests.inputs import EDGE_LINES, fetch, fetches_df, lines_df


def test_payload_bytes_follow_line_ends_and_latin1(spark):
    f = fetches_df(
        spark,
        [
            fetch(1, 7, "2024-01-15", "2024-01-16 20:00:00", line_end="CRLF"),
            fetch(2, 7, "2024-01-16", "2024-01-17 20:00:00", line_end="LF"),
            fetch(3, 7, "2024-01-17", "2024-01-18 20:00:00"),  # status 200, no lines
            fetch(4, 7, "2024-01-18", "2024-01-19 20:00:00", status=404),
        ],
    )
    lines = lines_df(spark, {1: EDGE_LINES[:2], 2: EDGE_LINES[12:13]})
    got = {r["fetch_id"]: r for r in files.replay_fetches(f, lines).collect()}
    assert bytes(got[1]["content"]) == ("\r\n".join(EDGE_LINES[:2]) + "\r\n").encode("latin-1")
    assert bytes(got[2]["content"]) == (EDGE_LINES[12] + "\n").encode("latin-1")
    assert bytes(got[3]["content"]) == b""
    assert got[4]["content"] is None and got[4]["outcome"] == "not_found"


def test_empty_and_blank_lines_survive_a_round_trip(spark):
    logged = ["", "  ", ";", "15/01/2024;1;A"]
    f = fetches_df(spark, [fetch(1, 7, "2024-01-15", "2024-01-16 20:00:00")])
    lines = lines_df(spark, {1: logged})
    back = files.explode_lines(files.replay_fetches(f, lines), ["fetch_id"]).orderBy("line_no")
    assert [r["line"] for r in back.collect()] == logged


def test_files_on_storage_read_like_payloads(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "20240115.csv"), "wb") as fh:
        fh.write(("\r\n".join(EDGE_LINES) + "\r\n").encode("latin-1"))
    scanned = files.read_files(spark, folder)
    assert scanned.count() == len(EDGE_LINES)
    row = scanned.where(F.col("line_no") == 2).first()
    assert row["coMoeda"] == 5 and row["noMoeda"] == "AÇO"


def test_landing_replaces_only_the_feed_days_written(spark, scratch):
    landing = os.path.join(scratch, "landing")
    f = fetches_df(
        spark,
        [
            fetch(1, 7, "2024-01-15", "2024-01-16 20:00:00"),
            fetch(2, 8, "2024-01-15", "2024-01-16 20:00:00"),
            fetch(3, 7, "2024-01-15", "2024-01-20 20:00:00"),
        ],
    )
    lines = lines_df(spark, {1: EDGE_LINES[:1], 2: EDGE_LINES[:2], 3: EDGE_LINES[:3]})
    payloads = files.replay_fetches(f, lines)
    files.land_payloads(payloads.where("fetch_id in (1, 2)"), landing)
    files.land_payloads(payloads.where("fetch_id = 3"), landing)
    kept = {(r["feed_id"], r["fetch_id"]) for r in files.read_landed(spark, landing).collect()}
    assert kept == {(7, 3), (8, 2)}
