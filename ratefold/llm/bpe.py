"""Byte-pair encoding and decoding by batched merge rounds in numpy.

The merges of a tokenizer are kept as sorted keys, one 64-bit number for each
pair of ids. Many words are encoded together: their symbols lie in one flat
array, every neighbouring pair is looked up by binary search, and each round
merges, in every word, all places of the pair with the lowest rank. The work
of a round covers only the words that still had a merge in the round before.

The encoder covers tokenizers whose text is normalised to NFC and lower case,
split by one pattern, mapped from bytes to characters and merged with a
word-end suffix. ``Bpe`` reads these parts from the tokenizer's JSON definition
and refuses a definition of another kind.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ratefold.llm.arrays import gather_runs, text_slices
from ratefold.llm.encoding import ChunkEncoder, definition, id_bytes, tokenizer_path
from ratefold.llm.tables import read

NO_RANK = np.int64(1) << 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one tokenizer definition (its JSON text)."""

    def __init__(self, definition_text: str):
        parts = json.loads(definition_text)
        model, steps = parts["model"], (parts["normalizer"] or {}).get("normalizers", [])
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s.get("type") for s in splits] != ["Split", "ByteLevel"] or not model["end_of_word_suffix"] or parts["decoder"]:
            raise ValueError("the tokenizer has normalizing, splitting or decoding steps that this encoder does not have")
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocabulary[p[side]] for p in pairs], dtype=np.int64) for side in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.span = np.int64(max(vocabulary.values()) + 1)
        keys = left * self.span + right
        keys, first = np.unique(keys[::-1], return_index=True)  # of a repeated pair the last rank holds
        self.keys, self.rank = keys, len(pairs) - 1 - first
        self.merged = merged
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.pieces: dict[str, list[int]] = {}

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words until no pair is known; words lie between the n+1 bounds."""
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        done_symbols, done_words = [], []
        while len(symbols):
            key = symbols[:-1] * self.span + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.rank[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            least = np.repeat(lowest, sizes)
            active = least < NO_RANK
            if not active.all():
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
                symbols, word, rank, least = symbols[active], word[active], rank[active], least[active]
            hit = rank == least
            # Of overlapping places, as in a run of one symbol, every other one merges, from the left.
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit, -1, index)) - 1
            hit &= run % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, rank, 0)], symbols)
            keep = np.ones(len(hit), dtype=bool)
            keep[1:] = ~hit[:-1]
            symbols, word = symbols[keep], word[keep]
        if not done_symbols:
            return symbols, np.zeros(len(bounds), dtype=np.int64)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(bounds)))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of pieces that the split pattern has cut out."""
        raw = [w.encode() for w in words]
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        symbols[bounds[1:] - 1] = self.final[data[bounds[1:] - 1]]
        symbols, bounds = self.merge(symbols, bounds)
        flat = symbols.tolist()
        return [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def split(self, text: str) -> list[str | int]:
        """The pieces of a text in order; special tokens stand as their ids."""
        out: list[str | int] = []
        at = 0
        for found in self.special_pattern.finditer(text):
            out += [*self._split_plain(text[at : found.start()]), self.special[found.group()]]
            at = found.end()
        return out + self._split_plain(text[at:])

    def _split_plain(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # str.lower depends on the neighbours of a capital sigma only; the tokenizer lower-cases single characters.
        text = "σ".join(part.lower() for part in text.split("Σ"))
        return self.pattern.findall(text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts."""
        split = [self.split(t) for t in texts]
        new = list({p for pieces in split for p in pieces if isinstance(p, str) and p not in self.pieces})
        if len(self.pieces) > 500_000:
            self.pieces.clear()
            new = list({p for pieces in split for p in pieces if isinstance(p, str)})
        if new:
            self.pieces.update(zip(new, self.encode_words(new), strict=True))
        return [[i for p in pieces for i in ([p] if isinstance(p, int) else self.pieces[p])] for pieces in split]

    def decoder(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text of every id with the space that joins tokens: bytes, starts and lengths by id."""
        size = max(self.tokens) + 1
        texts = [(self.tokens.get(i, "") + " ").encode() for i in range(size)]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


_built: dict[str, tuple[Bpe, ChunkEncoder, tuple]] = {}


def _build(definition_text: str) -> tuple[Bpe, ChunkEncoder, tuple]:
    """One encoder and decoder per worker process."""
    if definition_text not in _built:
        bpe = Bpe(definition_text)
        _built.clear()
        _built[definition_text] = bpe, ChunkEncoder(bpe.encode, list(bpe.special), lower=True, drop_space=True), bpe.decoder()
    return _built[definition_text]


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every text.

    ``ids`` are little-endian unsigned 32-bit integers. ``decoded`` joins the
    tokens' strings by single spaces, special tokens included. A NULL text
    counts as empty, gives no ids and decodes to an empty text. Repeated rows
    give repeated results; other columns are ignored.
    """
    return _apply(documents, tokenizer, "doc_id bigint, ids binary, decoded string", lambda ids, text: (ids, text.decode()), (pa.binary(), pa.string()))


def digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """As ``encode_and_decode``, with the number of ids and SHA-256 digests of both results in their place."""
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _apply(documents, tokenizer, schema, lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()), (pa.int64(), pa.string(), pa.string()))


def _apply(documents: DataFrame, tokenizer: str, schema: str, of, kinds: tuple) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder, (data, starts, lengths) = _build(tokenizer)
        for batch in batches:
            for rows, text, offsets in text_slices(batch, "text"):
                ids, bounds = encoder(text, offsets)
                decoded = gather_runs(data, starts[ids], lengths[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds].tolist()
                raw, bounds = id_bytes(ids), (4 * bounds).tolist()
                found = [of(raw[a:b], decoded[c : max(c, d - 1)]) for a, b, c, d in zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:], strict=True)]
                columns = zip(*found, strict=True)
                yield pa.record_batch([rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, schema)


def documents_encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and decoded text of every text of ``documents``."""
    return digests(read(spark, folder, "documents"), definition(tokenizer_path("word_bpe_49k.json")))
