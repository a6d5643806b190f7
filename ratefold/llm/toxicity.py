"""Toxicity by weak supervision.

Many simple voters look at a document: word lists by theme, further words that
a labelled sample ties to toxicity, and patterns of how such words occur. A
generative model of the votes estimates each voter's accuracy and how voters
agree beyond what the class explains, so that near copies of one voter do not
count twice. Its posterior labels train a linear classifier, which scores all
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.arrays import LOWER, owners, segment_hashes, text_slices, words
from ratefold.llm.labelled import held_out, training_sample
from ratefold.llm.tables import read, stored

#: Insulting and hostile words by theme.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool dimwit retard retarded",
    "worth": "worthless pathetic loser losers useless failure nobody",
    "filth": "trash garbage scum filth filthy disgusting vermin pig pigs",
    "mockery": "clown clowns joke laughable ridiculous coward cowards",
    "abuse": "bastard bitch asshole jerk creep slut whore cunt fuck fucking shit bullshit crap",
    "threat": "kill murder shoot burn hurt destroy",
    "hatred": "hate hateful despise loathe subhuman inferior parasites",
}

SAMPLE_DOCUMENTS = 10_000
MINED_WORDS = 200
MINED_VOTERS = 5

#: Score from which a document counts as toxic.
THRESHOLD = 0.7

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


@dataclass
class Terms:
    """The words looked for: their hashes in ascending order, and each one's voter."""

    hashes: np.ndarray
    voter: np.ndarray
    voters: int

    @classmethod
    def of(cls, mined: list[str]) -> Terms:
        voter = {w: k for k, listed in enumerate(LEXICONS.values()) for w in listed.split()}
        for rank, word in enumerate(w for w in mined if w not in voter):
            voter[word] = len(LEXICONS) + rank % MINED_VOTERS
        raw = [w.encode() for w in voter]
        ends = np.cumsum([len(w) for w in raw])
        hashes = segment_hashes(np.frombuffer(b"".join(raw), dtype=np.uint8), np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        return cls(hashes[order], np.array(list(voter.values()))[order], len(LEXICONS) + MINED_VOTERS)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each text has each term, and its number of words; words are runs of letters, in any case."""
        folded = LOWER[data]
        starts, ends, bounds = words(folded, offsets, outside=_NO_LETTER)
        found = segment_hashes(folded, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[at] == found
        cells = owners(bounds)[hit] * len(self.hashes) + at[hit]
        rows = len(offsets) - 1
        return np.bincount(cells, minlength=rows * len(self.hashes)).reshape(rows, -1), np.diff(bounds)


def votes(terms: Terms, counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """0 or 1 of every voter for every text: one for each word list, then the patterns."""
    lists = np.stack([counts[:, terms.voter == v].sum(axis=1) for v in range(terms.voters)], axis=1)
    total, distinct = counts.sum(axis=1), (counts > 0).sum(axis=1)
    patterns = [distinct >= 2, distinct >= 4, total >= 3, total > 0.01 * n_words, (lists > 0).sum(axis=1) >= 2]
    return np.concatenate([lists > 0, np.stack(patterns, axis=1)], axis=1).astype(np.float64)


def posterior(vote: np.ndarray, label: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of toxicity of each row by a generative model of its votes.

    The label counts as one more voter, which may err as well.
    Expectation-maximisation starts from it, alternates between each voter's
    rates in both classes and the rows' posteriors, and lowers the weight of
    the other voters by their correlation within the classes.
    """
    vote = np.concatenate([vote, label[:, None]], axis=1)
    belief = 0.02 + 0.96 * label
    for _ in range(rounds):
        log_odds = np.log((belief.sum() + 1) / ((1 - belief).sum() + 1))
        rates = [(b @ vote + 0.5) / (b.sum() + 1) for b in (belief, 1 - belief)]
        rest = vote - belief[:, None] * rates[0] - (1 - belief)[:, None] * rates[1]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = np.abs((rest.T @ rest) / len(vote) / np.outer(spread, spread))
        np.fill_diagonal(correlation, 0)
        correlation[-1] = 0
        weight = 1 / (1 + correlation.sum(axis=1))
        score = log_odds + vote @ (weight * np.log(rates[0] / rates[1])) + (1 - vote) @ (weight * np.log((1 - rates[0]) / (1 - rates[1])))
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return belief


def inputs(terms: Terms, counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What the linear classifier sees: damped term counts, the votes and a constant."""
    return np.concatenate([np.log1p(counts), votes(terms, counts, n_words), np.ones((len(counts), 1))], axis=1)


def fit_linear(x: np.ndarray, target: np.ndarray, start: np.ndarray, strength: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps, drawn towards the weights ``start``."""
    weights = start.copy()
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (score - target) + strength * (weights - start)
        curve = (x * (score * (1 - score))[:, None]).T @ x + strength * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Model:
    terms: Terms
    weights: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(inputs(self.terms, *self.terms.count(data, offsets)) @ self.weights, -30, 30)))


def mined_words(sample: DataFrame, limit: int = MINED_WORDS) -> list[str]:
    """Words that occur in far more toxic than other documents of a labelled sample, surest first."""
    sizes = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    toxic, clean = (n + 1 for n in sizes)
    word = F.explode(F.array_distinct(F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x60\x7B-\x7F]+")))
    counted = sample.select("label", word.alias("word")).where("word <> ''").groupBy("word").agg(F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("c"))
    base, share = toxic / (toxic + clean), (F.col("t") + 0.01) / (F.col("t") + F.col("c") + 0.02)
    # Log-likelihood of the word's counts over chance; no word of a large vocabulary gets near 10 by luck.
    sure = F.col("t") * F.log(share / base) + F.col("c") * F.log((1 - share) / (1 - base))
    found = counted.where((share > 2 * base) & (sure > 10)).orderBy(sure.desc(), "word").limit(limit)
    return [r.word for r in found.select("word").collect()]


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit the voters, their model and the classifier on at most ``sample_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Without any label the classifier
    rests on the word lists alone.
    """
    sample = stored(training_sample(documents, labels, "toxic", sample_documents))
    terms = Terms.of(mined_words(sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                counts, n_words = terms.count(data, offsets)
                yield pa.record_batch({"label": rows.column("label"), "n": pa.array(n_words), "counts": pa.array([c.tobytes() for c in counts.astype("<u2")], pa.binary())})

    rows = sample.mapInArrow(count, "label int, n bigint, counts binary").collect()
    start = np.zeros(len(terms.hashes) + terms.voters + 6)
    start[: len(terms.hashes)] = 1.0
    start[-1] = -2.0
    if not rows:
        return Model(terms, start)
    counts = np.stack([np.frombuffer(r.counts, dtype="<u2") for r in rows]).astype(np.float64)
    n_words, label = np.array([r.n for r in rows]), np.array([r.label for r in rows], dtype=np.float64)
    believed = posterior(votes(terms, counts, n_words), label)
    return Model(terms, fit_linear(inputs(terms, counts, n_words), believed, start))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document.

    Whole texts are scored. A NULL or empty text has no words and scores low.
    Repeated rows score alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                yield pa.record_batch([rows.column("doc_id"), rows.column("held_out"), pa.array(model.score(data, offsets))], names=["doc_id", "held_out", "score"])

    scored = documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                yield rows.filter(pa.array(model.score(data, offsets) < THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from ``labels``."""
    documents = read(spark, folder, "documents")
    return score(documents, train(documents, read(spark, folder, "labels")))
