"""The corpus operators against plain Python, on small rows with odd cases. All texts are made up."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratefold.llm import bpe, coded_ids, compression_rules, minhash, neighbours, packing, quality_model, repeated_lines, similar, toxicity, url_templates
from ratefold.llm.encoding import definition, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, kept string, score double"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(60), prose(200).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 90, 91)]
    odd = [None, "", " \n\t", "one", "Two words", "a\n\n\na\na", "it's 'So ''d 12 x <|endoftext|> É́Σ", "x" * 3000, prose(9000)]
    return odd + [f"{prose(30)}\n{passage}\n{prose(30)}", f"{passage}\n{prose(12)}", " ".join(base), " ".join(base).replace("a", "A"), *near, prose(70), prose(70)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns have the names of results; the last row repeats another."""
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    text = definition(tokenizer_path(name))
    return text, Tokenizer.from_str(text)


def test_ids_come_back_from_their_files(spark, documents, empty, texts, scratch):
    text, library = tokenizer("word_bpe_49k.json")
    coded_ids.write_ids(documents, f"{scratch}/ids", text, end_id=1)
    found = coded_ids.read_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    start = 0
    for row, i in zip(found, sorted([*range(len(texts)), 9]), strict=True):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    coded_ids.write_ids(empty, f"{scratch}/none", text, end_id=1)
    assert coded_ids.id_checksums(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(20)])
    lengths = coded_ids.code_lengths(counts, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() == 1
    assert sorted(coded_ids.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 16).tolist()) == [1, 3, 3, 3, 4, 4]


def test_merge_rounds_equal_the_library(documents, texts):
    text, library = tokenizer("word_bpe_49k.json")
    for row in bpe.encode_and_decode(documents, text).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once(documents, empty, texts):
    text, library = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(documents, text, end_id=0, capacity=256).toPandas()
    for i, expected in enumerate(texts):
        own = rows[rows.doc_id == i].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library.encode(expected or "", add_special_tokens=False).ids, 0]
        assert (own.length[1:] == 256).all() and [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1
    assert packing.pack(empty, text, end_id=0).count() == 0


def test_rule_statistics(documents, empty, texts):
    for row in compression_rules.judge(documents).collect():
        text = texts[row.doc_id] or ""
        found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(found) < 1000 else set()
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(found), sum(map(len, found)), len(lines) - len(set(lines)))
        if len(found) < 1000:
            assert row.n_repeat_words == len(repeated)
    kept = compression_rules.keep_good(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {8, 9, 10, 11, 12, 13, 14, 15, 16, 17}
    assert compression_rules.judge(empty).count() == 0


def test_later_copies_of_a_passage_go(documents, empty, texts):
    rows = {r.doc_id: r for r in repeated_lines.drop_repeats(documents).collect()}
    assert rows[9].text == texts[9]
    assert rows[10].text == texts[10].split("\n")[1]
    assert rows[0].text is None and rows[5].text == texts[5] and rows[9].kept == "x"
    assert repeated_lines.drop_repeats(empty).count() == 0


def test_copies_inside_lines_go_from_edge_to_edge(spark):
    passage = " ".join(f"p{k}" for k in range(50)).replace("p20 ", "p20\n")
    short = passage.rpartition(" ")[0]
    texts = [f"a b {passage} c", f"d\ne {passage} f\ng", f"h\n{passage} i", f"j {passage}\nk", f"l {short} m", passage, " ".join(["n"] * 120)]
    found = repeated_lines.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    kept = {r.document.doc_id: r.document.text for r in found}
    assert [kept[k] for k in range(7)] == [texts[0], "d\ne f\ng", "h\ni", "j\nk", texts[4], "", " ".join(["n"] * 50)]
    assert {r.document.doc_id: [tuple(x) for x in r.removed] for r in found}[1] == [(2, 51)]


@pytest.mark.parametrize("join", [similar.similar_documents, minhash.near_duplicates])
@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_all_pairs(documents, empty, texts, join, n, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        found = WORD.findall((text or "").translate(lower))
        sets.append({tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    found = join(documents, n, percent).collect()
    assert len(found) == len(texts) + 1 and join(empty, n, percent).count() == 0
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), g) for i, g in enumerate(group)}


@pytest.mark.parametrize("join", [similar.similar_documents, minhash.near_duplicates])
def test_texts_without_an_id_link_others(spark, join):
    base = [f"w{k}" for k in range(100)]
    changed = lambda *places: " ".join("new" if k in places else word for k, word in enumerate(base))
    rows = [(1, changed()), (None, changed(20)), (None, changed(20)), (3, changed(20, 60)), (None, "x y z"), (None, "x y z"), (4, "other words")]
    found = join(spark.createDataFrame(rows, "doc_id bigint, text string"), n=5, percent=85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (0, 1), (1, 1), (3, 1), (4, 4)]


def test_one_document_of_each_group_stays(documents, empty):
    assert {r.doc_id for r in similar.one_of_each(documents).collect()} == {*range(12), 16, 17}
    assert similar.one_of_each(empty).count() == 0


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(60, 8)).astype("<f4")]
    vectors[20:40] = [vectors[0]] * 20
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    rows = [*enumerate(vectors), *((100 + k, v) for k, v in enumerate(odd))]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), "vec_id % 10 = 0", k=5).toPandas()
    matrix = np.array(vectors)
    assert set(found.query_id) == {0, 10, 20, 30, 40, 50}
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(60), distance)) if i != query][:5]
        assert own.sort_values("rank").vec_id.tolist() == expected
    assert neighbours.search(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "true").count() == 0


@pytest.mark.parametrize("distinct", [2, 3, 8, 11, 25])
def test_no_neighbour_is_missed_among_few_distinct_vectors(spark, distinct):
    vectors = np.random.default_rng(distinct).normal(size=(distinct, 8)).astype("<f4").astype(float)
    found = neighbours.search(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>"), "true").toPandas()
    assert set(found.query_id) == set(range(distinct))
    for query, own in found.groupby("query_id"):
        order = np.argsort(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert own.sort_values("rank").vec_id.tolist() == order[1:11].tolist()


def test_removed_passages_equal_a_search_of_all_runs(spark):
    """Every run of 6 words is looked up in all texts; the first place where it stands keeps it."""
    rng, n = random.Random(11), 6
    prose = lambda k: [rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 3) for _ in range(k)]
    shared = [prose(rng.randint(6, 40)) for _ in range(8)]
    texts = [sum((part for _ in range(rng.randint(0, 4)) for part in (prose(rng.randint(0, 15)), rng.choice(shared)[rng.randint(0, 3) :])), []) for _ in range(60)]
    texts += [texts[3], prose(5)]
    first, expected = {}, {}
    for doc_id, text in enumerate(texts):
        for at in range(len(text) - n + 1):
            place = first.setdefault(tuple(text[at : at + n]), (doc_id, at))
            if place[0] != doc_id or at >= place[1] + n:
                expected.setdefault(doc_id, set()).update(range(at, at + n))
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.id: {w for p in r.removed for w in range(p["first"], p["last"] + 1)} for r in repeated_lines.repeated_passages(documents, n).collect()}
    assert found == expected


def test_passages_are_found_without_python_workers(spark):
    """Made-up texts: one repeats a word, so all its runs are equal, and one is too short for any."""
    texts = spark.createDataFrame([(1, 0, " ".join(["n"] * 80)), (2, 0, " ".join(f"w{k}" for k in range(300))), (3, 0, "a b"), (4, 0, None)], "id bigint, version bigint, text string")
    found = repeated_lines._all_stretches(texts, 50)
    runs = repeated_lines._single_runs(texts.where("id = 2").selectExpr("*", "array(named_struct('first', 3, 'last', 5)) AS stretches"), 50)
    assert not any("MapInArrow" in f._jdf.queryExecution().toString() for f in (found, runs))
    starts = {k: sorted(s for r in found.collect() if r.id == k for s in range(r.first, r.last + 1)) for k in range(1, 5)}
    assert starts == {1: list(range(31)), 2: list(range(251)), 3: [], 4: []}
    assert [r["at"] for r in runs.collect()] == [3, 4, 5]


def test_doubled_words_do_not_add_stretches(spark):
    """Made-up text in which every word stands twice, between blanks of all kinds."""
    text = "\n " + "".join(f"w{k // 2}{blank}" for k, blank in zip(range(2000), itertools.cycle([" ", "\t\t", "\r\n", "\x0b", " \x0c"])))
    found = repeated_lines._all_stretches(spark.createDataFrame([(1, 0, text)], "id bigint, version bigint, text string"), 50).collect()
    assert sorted(s for r in found for s in range(r.first, r.last + 1)) == list(range(1951))
    assert len(found) < 2000 / 8


def test_runs_of_words_are_hashed_in_compiled_code(spark):
    """Spark interprets lambda functions, which is slow for long runs; only single words are hashed in one."""
    texts = spark.createDataFrame([(1, 0, "a b", [(0, 0)])], "id bigint, version bigint, text string, stretches array<struct<first:int,last:int>>")
    for found in (repeated_lines._all_stretches(texts, 50), repeated_lines._single_runs(texts, 50)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "xxhash64(slice(" in plan and not re.search(r"lambdafunction\([^\n]*xxhash64\(slice\(", plan)


def test_urls_follow_rules_then_templates(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/en/12", "http://b.org", "http://x.com/de/5#a", None, "no url", "http://shop.net/de/7"]
    urls += [f"http://s{k}.com/de/{k}" for k in range(40)]
    found = {r.page_id: r for r in url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(6)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.org", "", None, "allow"),
        ("x.com", "/de/5", "com/de/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert found[6].verdict == "block"  # its template is blocked wherever a rule decides


def test_a_template_without_labels_follows_its_host(spark):
    rules = {"bad.net/a/": "block", "mixed.net/a/": "block", "mixed.net/c/": "allow"}
    urls = [f"http://{host}/{part}/{k}" for host, part in (("bad.net", "a"), ("mixed.net", "a"), ("mixed.net", "c")) for k in range(30)]
    urls += ["http://bad.net/b/1", "http://mixed.net/b/1", "http://other.net/b/1"]
    found = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).where("rule is null")
    assert {r.host: r.verdict for r in found.collect()} == {"bad.net": "block", "mixed.net": "allow", "other.net": "allow"}


def test_templates_tell_deep_paths_apart(spark):
    """Rules that differ at the fifth segment decide what pages beside them, without a rule, are worth."""
    rules = {"deep.net/a/b/c/d/bad/1": "block", "deep.net/a/b/c/d/good/1": "allow"}
    urls = [f"http://deep.net/a/b/c/d/{part}/{k}" for part in ("bad", "good") for k in range(100, 300)]
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(urls)], "page_id bigint, url string, host string, n int")
    found = url_templates.judge(pages.union(pages.limit(1)), rules).collect()
    assert len(found) == 401
    assert {(r.path.split("/")[5], r.verdict) for r in found if r.rule is None} == {("bad", "block"), ("good", "allow")}
    assert url_templates.judge(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize(("module", "label", "score"), [(toxicity, "toxic", 0.98), (quality_model, "quality", 0.99)])
def test_held_out_labels_are_predicted(spark, data_root, module, label, score):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = module.score(documents, module.train(documents, labels)).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found[label]).mean() >= score


def test_quality_is_learnt_from_every_passage(spark):
    """Bad documents differ from good ones in one short stretch, at a place of its own in a long text."""
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    rows = []
    for k in range(160):
        place = rng.randrange(7000)
        rows.append((k, f"{prose(place)} {'#$%&|<>* ' * 60 if k % 2 else prose(90)} {prose(7000 - place)}"))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(160)], "doc_id bigint, quality int")
    found = quality_model.score(documents, quality_model.train(documents, labels)).where("held_out").collect()
    assert sum(r.predicted == 1 - r.doc_id % 2 for r in found) >= 0.95 * len(found)


@pytest.mark.parametrize("module", [toxicity, quality_model])
def test_scores_without_labels(spark, documents, empty, module):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    model = module.train(documents, labels)
    assert module.score(documents, model).where("score between 0 and 1").count() == documents.count()
    assert module.score(empty, model).count() == 0


def test_digest_of_no_ids(documents):
    text, _ = tokenizer("word_bpe_49k.json")
    row = bpe.digests(documents.where("doc_id = 0"), text).first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)
