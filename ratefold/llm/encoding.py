"""Token ids of many texts at once, each distinct piece of text encoded a single time.

Natural text repeats its words, while an encoder takes microseconds for each
one. The texts are therefore cut into chunks at places where the tokenizers'
split patterns always end a token: where white space begins, and where ASCII
punctuation or a digit follows a letter. Each distinct chunk goes through the
encoder once per worker process; the ids of a text are those of its chunks in
order.

Texts that hold the string of a special token or white space outside ASCII
are encoded whole, because a token may span a chunk's edge there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from ratefold.llm.arrays import LOWER, SPACE, gather_runs, segment_hashes

Encode = Callable[[list[str]], list[list[int]]]

#: Last bytes of the white-space characters outside ASCII, by the bytes before.
WIDE_SPACES = {
    b"\xc2": (0x85, 0xA0),
    b"\xe1\x9a": (0x80,),
    b"\xe2\x80": (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF),
    b"\xe2\x81": (0x9F,),
    b"\xe3\x80": (0x80,),
}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_CLOSES = np.zeros(256, dtype=bool)
_CLOSES[:128] = ~_LETTER[:128]
#: Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_LATIN = np.zeros(256, dtype=bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False


def _flagged(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Texts to encode whole."""
    raw, found = data.tobytes(), []
    spaces = [lead + bytes([last]) for lead, lasts in WIDE_SPACES.items() if lead in raw for last in lasts]
    for text in [*special, *spaces]:
        at = raw.find(text)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            found.append(row)
            at = raw.find(text, int(offsets[row + 1]))
    return np.unique(np.array(found, dtype=np.int64))


def _chunks(data: np.ndarray, offsets: np.ndarray, drop_space: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each chunk, and the n+1 offsets of the texts' chunks.

    White space opens the chunk after it, or is in none if ``drop_space``.
    """
    space = SPACE[data]
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _LATIN[data[1:]]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = letter[:-1] & _CLOSES[data[1:]]
    cut[1:-1] |= (space[1:] != space[:-1]) if drop_space else (space[1:] & ~space[:-1])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    if drop_space:
        text = ~space[starts]
        starts, ends = starts[text], ends[text]
    return starts, ends, np.searchsorted(starts, offsets)


class ChunkEncoder:
    """Encodes batches of texts and remembers the ids of every chunk seen.

    ``encode`` maps texts to lists of ids. ``lower``: it lower-cases anyway, so
    chunks may be folded before they are compared. ``drop_space``: it gives
    white space no ids. ``special``: strings of tokens recognised anywhere in
    a text. The memory holds ``capacity`` chunks at most and is then begun anew.
    """

    def __init__(self, encode: Encode, special: list[str], lower: bool, drop_space: bool, capacity: int = 1_500_000):
        self.encode, self.special = encode, [s.encode() for s in special]
        self.lower, self.drop_space, self.capacity = lower, drop_space, capacity
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.place = np.empty(0, dtype=np.int64)
        self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.encode(texts)
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.int32, count=int(size.sum()))
        place = len(self.ids) + np.cumsum(size) - size
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.place = np.concatenate([self.place, place])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n+1 offsets of the texts in it."""
        whole = _flagged(data, offsets, self.special)
        folded = LOWER[data] if self.lower else data
        starts, ends, bounds = _chunks(data, offsets, self.drop_space)
        if not len(starts):
            return np.empty(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        hashes = segment_hashes(folded, starts, ends)
        codes, distinct = pd.factorize(hashes)
        first = np.empty(len(distinct), dtype=np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self.known) > self.capacity:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != distinct
        if new.any():
            raw, f = folded.tobytes(), first[new]
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[f].tolist(), ends[f].tolist(), strict=True)])
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][codes]
        ids = gather_runs(self.ids, self.place[at][codes], size)
        running = np.concatenate([[0], np.cumsum(size)])
        out = running[bounds]
        if len(whole):
            parts = np.split(ids, out[1:-1])
            raw = data.tobytes()
            for row, found in zip(whole.tolist(), self.encode([raw[offsets[r] : offsets[r + 1]].decode() for r in whole.tolist()]), strict=True):
                parts[row] = np.array(found, dtype=np.int32)
            ids = np.concatenate(parts)
            out = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, out


_encoders: dict[str, ChunkEncoder] = {}


def library_encoder(definition: str) -> ChunkEncoder:
    """An encoder by the tokenizers library for a tokenizer's JSON definition, one per worker process."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        one, spaced, upper = encode(["a", " a", "A"])
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        _encoders.clear()
        _encoders[definition] = ChunkEncoder(encode, special, lower=upper == one, drop_space=spaced == one)
    return _encoders[definition]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file; the folder is the argument or else the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def definition(path: str) -> str:
    """A tokenizer's JSON text, which tasks get instead of a path that their machine may lack."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append an end id to every text's ids."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


def id_bytes(ids: np.ndarray) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return ids.astype("<u4").tobytes()


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one array; the offsets count its items."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
