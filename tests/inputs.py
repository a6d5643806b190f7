"""Small made-up fetch logs and file lines for the tests.

All values are invented; the edge lines follow the shapes a daily rate file
can take (short lines, tokens, thousands separators, impossible dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratefold.schemas import FIELDS, TARGET_SCHEMA

FETCH_DDL = (
    "fetch_id bigint, feed_id bigint, run_date date, file_name string, url string, "
    "fetched_at timestamp_ntz, status int, content_type string, line_end string, error string"
)
LINE_DDL = "fetch_id bigint, line_no int, " + ", ".join(f"{f} string" for f in FIELDS)

# The edge-case file of one day, as ';'-separated text (made up).
EDGE_LINES = [
    "15/01/2024;220;A;USD;4,87650000;4,87710000;1,00000000;1,00000000",
    "15/01/2024;005;A;AÇO;0,06912345;0,06934567;70,35000000;70,55000000",
    "15/01/2024;978;B;EUR;5,33930000;5,34190000;1,09490000;",
    "15/01/2024;978;B;EUR;5,33930000;5,34190000;1,09490000;1,09530000",
    "15/01/2024;978;B;EUR;5,33930000;5,34190000;1,09490000;1,09530000",
    "12/01/2024;540;B;GBP;6,20000000;6,21000000;1,27000000;1,28000000",
    "15/01/2024;998;A;XAU;1234,56789012;0,000000005;9999999,99999999;1,00000000",
    "15/01/2024;111;A;AAA;1.234,56;1,0;1,0;1,0",
    "31/02/2024;112;A;BBB;1,0;1,0;1,0;1,0",
    "15/01/2024;;A;CCC;1,0;1,0;1,0;1,0",
    "15/01/2024;113;A;DDDD;1,0;1,0;1,0;1,0",
    "15/01/2024;114;A;EEE;10000000,0;1,0;1,0;1,0",
    "15/01/2024;115;A",
    "15/01/2024;116;A;NA;1,0;1,0;1,0;1,0",
]


def fields_of(line: str) -> tuple:
    parts = line.split(";")
    return tuple(parts + [None] * (8 - len(parts)))


def fetch(fetch_id, feed_id, run_date, fetched_at, status=200, line_end="LF", error=None) -> tuple:
    d = dt.date.fromisoformat(run_date)
    name = d.strftime("%Y%m%d") + ".csv"
    return (
        fetch_id,
        feed_id,
        d,
        name,
        f"https://rates.example/{feed_id}/{name}",
        dt.datetime.fromisoformat(fetched_at),
        status,
        "text/csv",
        line_end if status == 200 else None,
        error,
    )


def fetches_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FETCH_DDL)


def lines_df(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    rows = [(fid, i + 1, *fields_of(text)) for fid, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, LINE_DDL)


def store_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def quote(feed_id, day, code, tp="A", sym="USD", rate="1.00000000", loaded=None) -> tuple:
    from decimal import Decimal

    r = Decimal(rate)
    return (feed_id, code, dt.date.fromisoformat(day) if day else None, loaded, tp, sym, r, r, r, r)
