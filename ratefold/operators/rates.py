"""Published rates over time: a rate for every day, monthly figures, versions and sudden moves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratefold.schemas import RATE_FIELDS

CURRENCY = ["feed_id", "coMoeda"]


def quotes_in_force(store: DataFrame) -> DataFrame:
    """One quote per feed, currency and date with both rates: the one loaded last.

    Of rows loaded at the same time the greatest rates count, so repeated rows and
    their order make no difference. A load time beats none.
    """
    usable = store.where("dtReferencia is not null and txCompra is not null and txVenda is not null")
    last = F.max(F.struct("dtExecucaoDag", "txCompra", "txVenda")).alias("k")
    return usable.groupBy(*CURRENCY, "dtReferencia").agg(last).select(*CURRENCY, F.col("dtReferencia").alias("quote_date"), "k.txCompra", "k.txVenda")


def daily_rates(store: DataFrame, start: str, end: str) -> DataFrame:
    """The rate in force on each calendar day from ``start`` to ``end``, carried forward from the last quote.

    A quote is in force until the day before the next one. Days before a currency's
    first quote have no row. The window sees one row per currency and date.
    """
    following = F.lead("quote_date").over(Window.partitionBy(*CURRENCY).orderBy("quote_date"))
    first = F.greatest("quote_date", F.lit(start).cast("date"))
    last = F.least(F.date_sub("next", 1), F.lit(end).cast("date"))
    spans = quotes_in_force(store).withColumn("next", following).withColumns({"first": first, "last": last}).where("first <= last")
    return spans.select(*CURRENCY, F.explode(F.sequence("first", "last")).alias("day"), "quote_date", "txCompra", "txVenda")


def monthly_rates(store: DataFrame) -> DataFrame:
    """Days quoted, mean and closing rates per currency and month; days without a quote have no weight."""
    mean = lambda rate: (F.sum(F.col(rate).cast("decimal(38,8)")).cast("double") / F.count(F.lit(1))).alias(f"avg_{rate}")
    months = quotes_in_force(store).withColumn("month", F.trunc("quote_date", "month"))
    closing = F.max(F.struct("quote_date", "txCompra", "txVenda")).alias("k")
    return (
        months.groupBy(*CURRENCY, "month")
        .agg(F.count(F.lit(1)).alias("days"), mean("txCompra"), mean("txVenda"), closing)
        .select(*CURRENCY, "month", "days", "avg_txCompra", "avg_txVenda", F.col("k.quote_date").alias("closing_date"), F.col("k.txCompra").alias("closing_txCompra"), F.col("k.txVenda").alias("closing_txVenda"))
    )


def own_day_quotes(quotes: DataFrame, fetches: DataFrame) -> DataFrame:
    """The quotes that a file has for its own run date; of several for a currency, the one on its last line.

    ``quotes`` has ``fetch_id`` and ``line_no``; the columns of ``fetches`` are added.
    """
    dated = quotes.drop("feed_id").join(fetches, "fetch_id").where(F.col("dtReferencia") == F.col("run_date"))
    last = F.max(F.struct("line_no", "tpMoeda", "noMoeda", *RATE_FIELDS)).alias("k")
    return dated.groupBy(*fetches.columns, "coMoeda").agg(last).select(*fetches.columns, "coMoeda", "k.*")


def quote_versions(quotes: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every version of each published quote, with the time it was in force.

    The files of a feed day replace each other in the order they were fetched.
    A version lasts over all neighbouring files that quote the same values, until
    the next file, which has others or lacks the currency. Windows see the files
    of one feed day.
    """
    day = Window.partitionBy("feed_id", "run_date").orderBy("fetched_at", "fetch_id")
    files = fetches.where("status = 200").select("fetch_id", "feed_id", "run_date", "fetched_at", F.row_number().over(day).alias("place"), F.lead("fetched_at").over(day).alias("replaced_at"))
    values = F.struct("tpMoeda", "noMoeda", *RATE_FIELDS)
    quote = Window.partitionBy("feed_id", "run_date", "coMoeda").orderBy("place")
    goes_on = (F.lag("place").over(quote) == F.col("place") - 1) & (F.lag("values").over(quote) == F.col("values"))
    placed = own_day_quotes(quotes, files).withColumn("values", values)
    numbered = placed.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("new").over(quote).cast("int"))
    return (
        numbered.groupBy("feed_id", F.col("run_date").alias("dtReferencia"), "coMoeda", "version")
        .agg(F.min("fetched_at").alias("valid_from"), F.max(F.struct("place", "replaced_at", "values")).alias("k"))
        .select("feed_id", "dtReferencia", "coMoeda", "version", "valid_from", F.col("k.replaced_at").alias("valid_to"), "k.values.*")
    )


def sudden_moves(quotes: DataFrame, found: DataFrame, max_move: float | str) -> DataFrame:
    """Quotes that differ from the currency's previous one by more than ``max_move`` times its rate.

    ``found`` has the file in force of each feed day. Rates are compared as exact
    decimals, against the latest earlier day with a quote.
    """
    before = Window.partitionBy(*CURRENCY).orderBy("run_date")
    rates = ["txCompra", "txVenda"]
    previous = {"previous_date": F.lag("run_date").over(before)} | {f"previous_{rate}": F.lag(rate).over(before) for rate in rates}
    share = F.lit(Decimal(str(max_move)))
    moved = [F.abs(F.col(rate) - F.col(f"previous_{rate}")) > F.abs(f"previous_{rate}") * share for rate in rates]
    dated = own_day_quotes(quotes, found.select("feed_id", "run_date", "fetch_id")).withColumns(previous)
    return dated.where(moved[0] | moved[1]).select("feed_id", "run_date", "coMoeda", "fetch_id", "line_no", *rates, *previous)


def convert_amounts(payments: DataFrame, store: DataFrame) -> DataFrame:
    """Each payment in local money, at the sell rate in force on its ``day``, however old the quote.

    ``payments`` has ``day``, ``amount``, ``feed_id`` and ``coMoeda``; every row comes back
    once. Without a quote until that day, or without an amount, ``converted`` is NULL.
    Payments are first added to the dates on which their currency needs a rate, so a
    currency with very many payments is matched by date and not in one group.
    """
    quotes = quotes_in_force(store).drop("txCompra")
    asked = payments.select(*CURRENCY, F.col("day").alias("quote_date")).distinct()
    both = quotes.withColumn("day", F.lit(None).cast("date")).unionByName(asked.withColumn("day", F.col("quote_date")), allowMissingColumns=True)
    # A quote comes before the payments of its own day.
    past = Window.partitionBy(*CURRENCY).orderBy("quote_date", F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("day").isNull(), F.struct("quote_date", "txVenda")), ignorenulls=True).over(past)
    rates = both.withColumn("k", last).where("day is not null").select(*CURRENCY, "day", "k.quote_date", "k.txVenda")
    matched = payments.join(rates, [*CURRENCY, "day"], "left")
    return matched.select(*payments.columns, "quote_date", "txVenda", (F.col("amount") * F.col("txVenda").cast("double")).alias("converted"))
