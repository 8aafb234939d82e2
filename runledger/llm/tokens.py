"""Token ids of whole text columns from a public tokenizer file.

Byte-level BPE never merges across the start of a run of spaces or line feeds, so a text's ids are
the ids of its pieces cut there. Each worker encodes a piece once and then takes its ids from an
array, which is several times faster than encoding every text anew and gives the same ids. A special
token written out in a text gets its own id, as the tokenizer does by default; it must not contain blanks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from runledger.llm.words import run_hashes, text_slices

END_ID = 0
CACHED_PIECES = 2_000_000

_VALUES = np.random.default_rng(3141).integers(1, 2**64, 256, dtype=np.uint64)
_encoders: dict[int, Encoder] = {}


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a byte-level BPE tokenizer file to the workers; its size is that of the vocabulary.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each row's start, and at a space or line feed right after a letter or
    sign. After bytes that may end a rarer kind of white space nothing is cut."""
    cut = np.zeros(len(data), bool)
    blank = (data == 0x20) | (data == 0x0A)
    cut[1:] = blank[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    cut[2:] |= blank[2:] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes string columns with one tokenizer, keeping the ids of at most ``CACHED_PIECES`` pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for piece in found for i in piece), np.uint32, int(sizes.sum()))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        place = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, place, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.keys = np.insert(self.keys, place, keys)
        self.used += len(ids)

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        return np.flatnonzero(~known)

    def _of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = _piece_starts(data, bounds)
        if not len(at):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        keys, first, piece = np.unique(run_hashes(_VALUES[data], at), return_index=True, return_inverse=True)
        if len(new := self._missing(keys)):
            if len(self.keys) + len(new) > CACHED_PIECES:
                self._forget()
                new = np.arange(len(keys))
            raw, ends = data.tobytes(), np.append(at[1:], len(data))
            which = first[new]
            spans = zip(at[which].tolist(), ends[which].tolist())
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.keys, keys)[piece]
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[place] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(at, bounds)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, ids)`` for every row: its whole text's ids, then :data:`END_ID`."""
        for row, data, bounds in text_slices(texts):
            ids, ends = self._of(data, bounds)
            for i in range(len(ends) - 1):
                yield row + i, np.append(ids[ends[i] : ends[i + 1]], np.uint32(END_ID))


def encoder(definition: Broadcast) -> Encoder:
    """This worker's encoder for a tokenizer that :func:`tokenizer_file` sent."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition.value)
    return _encoders[key]
