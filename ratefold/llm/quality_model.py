"""Quality classifier: attention-based multiple-instance learning.

A label belongs to a whole document, but junk often fills only part of it. Each
document is therefore a bag of passages of about 512 bytes. A small network
encodes every passage, a gated attention layer learns from the documents'
labels how much each passage matters, and the weighted mean of the encoded
passages gives the document's score.

A passage is described by how it is written, not by its words: shares of
character classes and of changes between them, word lengths and repetition.
That suits any language and leaves nothing to look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.arrays import owners, segment_hashes, text_slices, words
from ratefold.llm.compression_rules import repeated
from ratefold.llm.labelled import held_out, training_sample
from ratefold.llm.tables import read, stored

PASSAGE_BYTES = 512

#: Bounds of the training sample: documents, and bytes of text in them. Documents are learnt from whole or not at all; scoring has no such bounds.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 64_000_000

THRESHOLD = 0.5

#: Character classes; bytes outside ASCII are the first.
CLASSES = ("", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:", "!?", "'\"()[]{}-", "#*$%&|<>=+/\\@^~_`")
_CLASS = np.zeros(256, dtype=np.int64)
for _number, _characters in enumerate(CLASSES):
    _CLASS[list(_characters.encode())] = _number
FEATURES = len(CLASSES) ** 2 + len(CLASSES) + 5


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the n+1 offsets of the texts' passages; an empty text has one."""
    size = np.diff(offsets)
    count = np.maximum(1, np.rint(size / PASSAGE_BYTES).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(count)])
    inner = np.arange(bounds[-1]) - np.repeat(bounds[:-1], count)
    edges = np.append(np.repeat(offsets[:-1], count) + inner * np.repeat(size, count) // np.repeat(count, count), offsets[-1])
    owner, many = np.repeat(np.arange(bounds[-1]), np.diff(edges)), int(bounds[-1])
    kinds, k = _CLASS[data], len(CLASSES)
    length = np.maximum(1, np.diff(edges))[:, None]
    shares = np.bincount(owner * k + kinds, minlength=many * k).reshape(many, k) / length
    changes = np.bincount(owner[:-1] * k * k + kinds[:-1] * k + kinds[1:], minlength=many * k * k).reshape(many, k * k) / length

    starts, ends, word_bounds = words(data, offsets)
    home, text = owner[starts], owners(word_bounds)
    word = segment_hashes(data, starts, ends)
    same = np.zeros(len(word), dtype=bool)
    same[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    total = np.maximum(1, np.bincount(home, minlength=many))
    per_word = [np.bincount(home, w, minlength=many) / total for w in ((ends - starts) / 10, same, repeated(word, home, first_too=False), repeated(word, text, first_too=False))]
    features = np.column_stack([shares, changes, *per_word, np.log1p(np.diff(edges)) / 10])
    return np.sqrt(features), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights: passage encoder, the two halves of the attention gate, attention and document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, features: np.ndarray, width: int = 16) -> Model:
        rng = np.random.default_rng(7)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)  # noise that only breaks the symmetry between units
        shape = {"encode": draw(features.shape[1], width), "encode_0": np.zeros(width), "gate": draw(width, width), "open": draw(width, width), "attend": draw(width), "judge": draw(width), "judge_0": np.zeros(1)}
        return cls(features.mean(axis=0), features.std(axis=0) + 0.02, shape)

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, first, size = self.weights, bounds[:-1], np.diff(bounds)
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_0"])
        gate, opened = np.tanh(hidden @ w["gate"]), _sigmoid(hidden @ w["open"])
        raw = (gate * opened) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), size))
        attention = raw / np.repeat(np.add.reduceat(raw, first), size)
        bag = np.add.reduceat(attention[:, None] * hidden, first)
        return {"x": x, "hidden": hidden, "gate": gate, "open": opened, "attention": attention, "bag": bag, "score": _sigmoid(bag @ w["judge"] + w["judge_0"])}

    def train(self, features: np.ndarray, bounds: np.ndarray, label: np.ndarray, steps: int = 250, rate: float = 0.02) -> None:
        """Minimise cross-entropy over all documents with Adam; both classes weigh the same."""
        w, first, size = self.weights, bounds[:-1], np.diff(bounds)
        weight = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        for step in range(1, steps + 1):
            f = self.forward(features, bounds)
            error = weight * (f["score"] - label)
            d_bag = np.repeat(error[:, None] * w["judge"], size, axis=0)
            pull = (d_bag * f["hidden"]).sum(axis=1) * f["attention"]
            d_raw = pull - f["attention"] * np.repeat(np.add.reduceat(pull, first), size)
            d_gate = d_raw[:, None] * w["attend"] * f["open"] * (1 - f["gate"] ** 2)
            d_open = d_raw[:, None] * w["attend"] * f["gate"] * f["open"] * (1 - f["open"])
            d_hidden = (f["attention"][:, None] * d_bag + d_gate @ w["gate"].T + d_open @ w["open"].T) * (1 - f["hidden"] ** 2)
            slopes = {"encode": f["x"].T @ d_hidden, "encode_0": d_hidden.sum(axis=0), "gate": f["hidden"].T @ d_gate, "open": f["hidden"].T @ d_open, "attend": (f["gate"] * f["open"]).T @ d_raw, "judge": f["bag"].T @ error, "judge_0": error.sum(keepdims=True)}
            for name, slope in slopes.items():
                slope = slope + 1e-4 * w[name]
                first_moment, second = moments[name]
                first_moment += 0.1 * (slope - first_moment)
                second += 0.01 * (slope**2 - second)
                w[name] = w[name] - rate * (first_moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Fit the model on all passages of at most ``sample_documents`` labelled documents; ``labels`` has ``doc_id`` and ``quality``.

    A document that would take the sample beyond ``sample_bytes`` is left out.

    Without labels of both kinds nothing can be learnt, and every document
    scores one half.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                features, bounds = passages(data, offsets)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "label": rows.column("label"), "features": pa.array([features[a:b].astype("<f4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())})

    sample = stored(training_sample(documents, labels, "quality", sample_documents))
    sizes = sample.select("doc_id", F.octet_length("text").alias("size")).orderBy(F.xxhash64("doc_id")).collect()  # at most sample_documents
    room, left_out = sample_bytes, []
    for row in sizes:
        if row.size <= room:
            room -= row.size
        else:
            left_out.append(row.doc_id)
    if left_out:
        sample = sample.where(~F.col("doc_id").isin(left_out))
    rows = sorted(sample.mapInArrow(describe, "doc_id bigint, label int, features binary").collect(), key=lambda r: r.doc_id)
    label = np.array([r.label for r in rows], dtype=np.float64)
    if len(set(label.tolist())) < 2:
        model = Model.new(np.zeros((1, FEATURES)))
        model.weights["judge"][:] = 0
        return model
    bags = [np.frombuffer(r.features, dtype="<f4").reshape(-1, FEATURES) for r in rows]
    features = np.concatenate(bags)
    model = Model.new(features)
    model.train(features, np.concatenate([[0], np.cumsum([len(b) for b in bags])]), label)
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` of every document.

    All passages of a text count. A NULL or empty text is scored as one empty
    passage. Repeated rows score alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = model.forward(*passages(data, offsets))["score"]
                yield pa.record_batch([rows.column("doc_id"), rows.column("held_out"), pa.array(found)], names=["doc_id", "held_out", "score"])

    scored = documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learnt from ``labels``."""
    documents = read(spark, folder, "documents")
    return score(documents, train(documents, read(spark, folder, "labels")))
