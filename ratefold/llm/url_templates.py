"""URL filter: rules, and for all other pages the templates of their paths.

Rules decide the pages they fit. What they decide also labels those pages, and
these labels judge the rest. A path becomes a template, in which segments that
vary within the host are wildcards, and the templates of a host form a tree by
their segments, however deep. Branches of one node with similar shares of blocked
pages are merged. A template's share of blocked pages is smoothed along the tree:
from the same template on all hosts over its host and each node on its way to
its own. So a template without labels follows its host, as far as the host's labels
agree. It is rejected when most of its pages are likely to be blocked.

Everything is DataFrame expressions. Pages are counted by template before the tree
is built, and those of large hosts are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratefold.llm.tables import read, stored

#: Verdict by host and path prefix; the part up to the first slash is the host.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: A segment stays in a template if this share of its host's pages, or of all pages, have it at its depth; others become wildcards.
LITERAL_SHARE = 0.05
#: Weight of the wider share, in pages, when a template's share is smoothed.
SMOOTHING = 5.0
#: Standard errors by which a branch must differ from its siblings to stay apart from them.
APART = 2.0
REJECT_FROM = 0.5
#: Hosts with this share of all pages, at most 1 / LARGE_HOST, are spread over so many tasks.
LARGE_HOST = 0.01
PARTS = 32


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(F.col(url).cast("string"), pattern, g), F.lit("")) for g in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and starts ``path``; NULL if none does."""
    found: Column = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _large_hosts(pages: DataFrame) -> list[str]:
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n").alias("total"))
    return [r.host for r in sizes.join(F.broadcast(total), F.col("n") >= LARGE_HOST * F.col("total")).select("host").collect()]


def _join(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: list[str], large: list[str]) -> DataFrame:
    """Left join with facts about hosts; rows of a large host are dealt by ``spread_by`` to several tasks, each with a copy of its facts."""
    is_large = F.col("host").isin(large)
    part = F.when(is_large, F.pmod(F.xxhash64(*spread_by), F.lit(PARTS)).cast("int")).otherwise(0)
    copies = F.when(is_large, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("part", part).join(facts.withColumn("part", F.explode(copies)), [*keys, "part"], "left").drop("part")


def _templates(pages: DataFrame, large: list[str]) -> DataFrame:
    """Add ``template``: the segments of each page's path, with ``*`` for those that vary."""
    pages = pages.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    counted = pages.select("host", F.posexplode("segments").alias("depth", "segment")).groupBy("host", "depth", "segment").agg(F.count(F.lit(1)).alias("n"))
    # A host with few pages says little about its segments, so what is common on all hosts counts as well.
    # That is at most 1 / LITERAL_SHARE segments for each depth.
    at_depth = F.broadcast(counted.groupBy("depth").agg(F.sum("n").alias("total")))
    everywhere = counted.groupBy("depth", "segment").agg(F.sum("n").alias("n")).join(at_depth, "depth")
    common = [r[0] for r in everywhere.where(F.col("n") >= LITERAL_SHARE * F.col("total")).select(F.concat_ws("/", "depth", "segment")).collect()]
    pages_at = counted.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    literal = _join(counted.where("n > 1"), pages_at, ["host", "depth"], ["segment"], large).where(F.col("n") >= LITERAL_SHARE * F.col("total"))
    by_host = literal.groupBy("host").agg(F.collect_set(F.concat_ws("/", "depth", "segment")).alias("literals"))
    stays = lambda key: key.isin(common) | F.coalesce(F.array_contains("literals", key), F.lit(False))
    template = F.transform("segments", lambda s, i: F.when(stays(F.concat_ws("/", i, s)), s).otherwise("*"))
    return _join(pages, by_host, ["host"], ["page_id", "path"], large).withColumn("template", template).drop("segments", "literals")


def _blocked_shares(templates: DataFrame) -> DataFrame:
    """``blocked_share`` of each ``host`` and ``template``, from its labelled pages ``n`` and the blocked ones among them, ``b``."""
    # A node of the tree is the hash of the segments that lead to it; level 0 is the host.
    node = lambda level: F.xxhash64(F.slice("template", 1, level))
    way = F.transform(F.sequence(F.lit(0), F.size("template")), lambda k: F.struct(k.alias("level"), node(k).alias("node"), node(F.greatest(k - 1, F.lit(0))).alias("parent")))
    ways = templates.select("*", F.explode(way).alias("at")).select("host", "template", "n", "b", "at.*")

    nodes = ways.groupBy("host", "level", "parent", "node").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    siblings = Window.partitionBy("host", "level", "parent")
    mean = F.try_divide(F.sum("b").over(siblings), F.sum("n").over(siblings))
    difference = F.try_divide("b", "n") - F.col("mean")
    error = F.sqrt(F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("n")))
    # A branch without labels joins no other: what is known above it reaches it by smoothing.
    side = F.when(F.col("n") > 0, F.when(F.abs(difference) > APART * error, F.signum(difference)).otherwise(0.0)).cast("int")
    nodes = nodes.withColumn("mean", mean).withColumn("side", side)
    alike = Window.partitionBy("host", "level", "parent", "side")
    merged = nodes.select("host", "level", "node", F.sum("n").over(alike).alias("n"), F.sum("b").over(alike).alias("b"))

    # Mixed labels further up say little about a template and weigh less.
    agree = F.coalesce(F.abs(2 * F.try_divide("b", "n") - 1), F.lit(0.0))
    weight = F.when(F.col("level") == F.size("template"), 1.0).otherwise(agree)
    step = F.struct("level", (weight * F.col("n")).alias("n"), (weight * F.col("b")).alias("b"))
    steps = ways.drop("n", "b").join(merged, ["host", "level", "node"]).groupBy("host", "template").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    anywhere = templates.groupBy("template").agg((F.sum("b") / (F.sum("n") + SMOOTHING)).alias("wider"))
    smoothed = F.aggregate("steps", F.col("wider"), lambda share, s: (s["b"] + SMOOTHING * share) / (s["n"] + SMOOTHING))
    return steps.join(anywhere, "template").select("host", "template", smoothed.alias("blocked_share"))


def judge(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` of every page.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the
    template's. A NULL URL, or one without ``://``, has an empty host and path;
    such pages share a template without labels and are allowed. Repeated rows
    count as often as they occur; other columns are ignored. An empty table gives
    an empty result.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path()
    rule_verdict: Column = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        rule_verdict = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(rule_verdict)
    parsed = pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path"))
    large = _large_hosts(parsed)
    marked = stored(_templates(parsed.withColumn("rule", matching_rule(rules)).withColumn("verdict", rule_verdict), large))
    templates = marked.groupBy("host", "template").agg(F.count("verdict").alias("n"), F.count_if(F.col("verdict") == "block").alias("b"))
    judged = _join(marked, _blocked_shares(templates), ["host", "template"], ["page_id", "path"], large)
    by_template = F.when(F.col("blocked_share") >= REJECT_FROM, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"), F.concat(F.lit("/"), F.concat_ws("/", "template")).alias("template"), "blocked_share")


def pages_by_template(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    return judge(read(spark, folder, "pages"))
