r"""Text deduplication: passages that the corpus has had before are removed.

A passage is a run of ``MIN_WORDS`` or more words; it may start and end anywhere
in a line. Only few texts hold a repeated one, and marks find them: every run of
that many words is represented by the short word n-gram at its first mark, and the
hashes of two words say whether they are one. Equal runs have equal representatives,
whatever stands around them, and neighbouring runs mostly share theirs, so a text has few.

Where a representative occurs more than once, the stretches of text that it stands
for are compared. Inside a passage they are equal as a whole. At its edges they
differ, and there the runs themselves are hashed and each is compared with the
first of its kind, which extends the match exactly to the passage's first and
last word. The first copy stays, later ones go.

All steps are DataFrame expressions. A passage in a third of all documents adds
some rows per copy; copies are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.sets import MAP_BITS
from ratefold.llm.tables import read, stored

MIN_WORDS = 50
#: Words in the n-grams that represent longer runs.
GRAM = 8
#: One place in so many is a mark; each number is for runs without a mark by the one before.
SHARES = (32, 16, 8, 2)
BLANKS = " \t\n\x0b\x0c\r"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hashed(texts: DataFrame, *others: str) -> DataFrame:
    """``words``, the hash of each word of the texts; numbers are hashed again much faster than words."""
    # Spark splits at a single character much faster than at a pattern.
    words = F.array_remove(F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    return texts.select("id", "version", *others, F.transform(words, lambda word: F.xxhash64(word)).alias("words"))


def _hash_of(start: str, length: Column) -> Column:
    """A hash of so many ``words`` from a position on. Outside of lambda functions, Spark compiles it."""
    return F.xxhash64(F.slice("words", F.col(start) + 1, length))


def _marks(pairs: Column, low: Column, high: Column, reach: int, shares: tuple[int, ...]) -> Column:
    """The mark ``at`` of the runs that start at the words from ``first`` to ``last``, for all starts from ``low`` to ``high``.

    A run's mark is the first of its ``reach`` first words where one of ``shares``
    divides the number in ``pairs``, which stands for this word and the next; a single
    frequent word would mark too many places. The next share is for runs without a mark by the
    one before. A run without any is marked by its own start.
    """
    if not shares:
        return F.transform(F.sequence(low, high), lambda i: F.struct(i.alias("at"), i.alias("first"), i.alias("last")))
    marked = F.transform(F.slice(pairs, low + 1, high - low + reach), lambda pair, i: F.when(pair % shares[0] == 0, i))

    def spans(at: Column) -> Column:
        start = lambda i: F.coalesce(F.get(at, i - 1) + 1, low)
        near = F.transform(at, lambda x, i: F.struct(x.alias("at"), F.greatest(start(i), x - reach + 1).alias("first"), F.least(x, high).alias("last")))
        far = F.transform(at, lambda x, i: F.struct(start(i).alias("first"), F.least(x - reach, high).alias("last")))
        some = lambda span: span["first"] <= span["last"]
        rest = F.transform(F.filter(far, some), lambda span: _marks(pairs, span["first"], span["last"], reach, shares[1:]))
        return F.concat(F.filter(near, some), F.flatten(rest))

    # The last mark lies just out of reach, so what no other covers is left to the next share.
    return _with(F.concat(F.transform(F.filter(marked, lambda i: i.isNotNull()), lambda i: low + i), F.array(high + reach)), spans)


def _all_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """``hash``, ``first``, ``last`` and ``content`` of the stretches of every text; ``texts`` has ``id``, ``version`` and ``text``.

    The runs that start at the words from ``first`` to ``last`` have the same mark;
    ``hash`` is that of the words there, ``content`` that of all words of these runs.
    """
    gram = max(2, min(GRAM, min_words - 1))
    # Without the shift, all pairs of equal words would have the number 0, which every share divides.
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda word, after: word.bitwiseXOR(F.shiftleft(after, 1)))
    marks = _with(pairs, lambda pairs: _marks(pairs, F.lit(0), F.size(pairs) - min_words, min_words - gram + 1, SHARES))
    marked = _hashed(texts).withColumn("marks", F.when(F.size("words") >= min_words, marks))
    # An inner generator would have the marks computed twice, to leave out texts without any.
    placed = marked.select("id", "version", "words", F.inline_outer("marks")).where("at is not null")
    content = _hash_of("first", F.col("last") - F.col("first") + min_words)
    return placed.select("id", "version", _hash_of("at", F.lit(gram)).alias("hash"), "first", "last", content.alias("content"))


def _single_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """``at`` and ``hash`` of each run in the ``stretches`` of these texts."""
    placed = _hashed(texts, "stretches").select("id", "version", "words", F.inline("stretches"))
    runs = placed.select("id", "version", "words", F.explode(F.sequence("first", "last")).alias("at"))
    return runs.select("id", "version", "at", _hash_of("at", F.lit(min_words)).alias("hash"))


def _version(text: str) -> Column:
    return F.xxhash64(F.col(text))


def _by_listing(rows: DataFrame, doc_id: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose id may be among the ``id`` of ``listed``, and all others, which need not be shuffled to find out.

    What is broadcast is a map of ``MAP_BITS`` bits, whatever the number of ids. Rows without an id may be listed.
    """
    place = lambda column: F.pmod(F.col(column).cast("bigint"), F.lit(MAP_BITS)) + 1
    bits = listed.select(place("id").alias("place")).where("place is not null").groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = F.broadcast(bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    marked = rows.select(F.struct("*").alias("row"), place(doc_id).alias("place"))
    marked = marked.join(bits, F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    may_be = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.col("place").isNull())
    return marked.where(may_be).select("row.*"), marked.where(~may_be).select("row.*")


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``id``, ``version`` (a hash of the text) and ``removed``: ``first`` and ``last`` word of each passage to remove, from 0.

    Only documents with such passages are listed. The order of the corpus is that
    of ``doc_id``; a copy that overlaps the first one in the same text stays.
    """
    found = stored(_all_stretches(documents.select(F.col("doc_id").cast("bigint").alias("id"), _version("text").alias("version"), "text"), min_words))
    several = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").drop("n")
    shared = found.join(several, "hash")

    def repeats(rows: DataFrame, key: list[str], at: str) -> DataFrame:
        """Each row with ``again``: whether an equal one stands earlier and does not overlap it."""
        start = rows.groupBy(*key).agg(F.min(F.struct("id", "version", at)).alias("original"))
        own = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("version") == F.col("original.version"))
        return rows.join(start, key).withColumn("again", ~own | (F.col(at) >= F.col(f"original.{at}") + min_words)).drop("original")

    # Most stretches are equal as a whole. Only where contents differ are single runs compared, once for each content.
    compared = stored(repeats(shared, ["hash", "content"], "first").where("again or mixed").select("id", "version", "first", "last", "again"))
    stretches = compared.where("not again").groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("stretches"))

    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("id")) & (_version("text") == F.col("version"))
    doubtful = _by_listing(documents.select("doc_id", "text"), "doc_id", stretches)[0].join(stretches.hint("shuffle_hash"), same)
    runs = stored(_single_runs(doubtful.select("id", "version", "text", "stretches"), min_words))

    single = repeats(runs, ["hash"], "at").where("again").select("id", "version", F.col("at").alias("first"), F.col("at").alias("last"))
    later = compared.where("again").select("id", "version", "first", "last").union(single)
    places = later.groupBy("id", "version").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("at"))
    opens = F.filter("at", lambda x, i: (i == 0) | (x["first"] > F.get("at", i - 1)["last"] + min_words))
    closes = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1)["first"] > x["last"] + min_words))
    return stored(places.select("id", "version", F.zip_with(opens, closes, lambda a, b: F.struct(a["first"].alias("first"), (b["last"] + min_words - 1).alias("last"))).alias("removed")))


def _cut(text: str, removed: str) -> Column:
    """The text without these passages. A line break on either side of a passage stays, else one side's blanks."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"), F.lit(0))
    blanks = lambda piece: F.regexp_extract(piece, r"^[\x20\x09-\x0D]*", 0)

    def after(pieces: Column, passage: Column, i: Column) -> Column:
        start = passage["last"] + 1
        end = F.coalesce(F.get(removed, i + 1)["first"], F.size(pieces))
        before, behind = blanks(F.get(pieces, passage["first"])), blanks(F.get(pieces, start))
        between = F.when(passage["first"] == 0, "").when(before.contains("\n"), before).otherwise(behind)
        rest = F.array_join(F.slice(pieces, start + 1, end - start), "")
        return F.when(start < end, F.concat(between, F.ltrim(rest, F.lit(BLANKS)))).otherwise("")

    first = lambda pieces: F.array_join(F.slice(pieces, 1, F.get(removed, F.lit(0))["first"]), "")
    return _with(pieces, lambda p: F.concat(first(p), F.array_join(F.transform(removed, lambda passage, i: after(p, passage, i)), "")))


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document as a struct ``document``, its text without repeated passages, and ``removed``, their word positions.

    A text of repeated passages only becomes empty. A NULL text stays NULL. Rows
    that repeat a ``doc_id`` and its text count as one document and are cut alike.
    """
    removed = repeated_passages(documents, min_words)
    listed, others = _by_listing(documents.select(F.struct("*").alias("document")), "document.doc_id", removed)
    same = F.col("document.doc_id").cast("bigint").eqNullSafe(F.col("id")) & (_version("document.text") == F.col("version"))
    kept = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(_cut("document.text", "removed"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    cut = listed.join(removed.hint("shuffle_hash"), same, "left").select(F.col("document").withField("text", kept).alias("document"), F.coalesce("removed", none).alias("removed"))
    return cut.union(others.select("document", none.alias("removed")))


def drop_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents, with all their columns, without passages that stand earlier in the corpus."""
    return without_repeats(documents, min_words).select("document.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, remaining ``text`` and ``removed`` passages of every row of ``documents``."""
    return without_repeats(read(spark, folder, "documents").select("doc_id", "text")).select("document.doc_id", "document.text", "removed")
