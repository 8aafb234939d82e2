"""Language identification by known words first, and by character n-grams for other words.

A known word scores its log frequency in each language. A word the model has not seen scores by its
longest character n-grams that are known in any language, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.workspace import materialize

UNDETERMINED = "und"
SAMPLED_TEXTS, LONGEST_GRAM = 2_000, 5
REMEMBERED_WORDS = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")
_COUNTS = "lang string, part string, n long"


def _grams(word: str, size: int) -> list[str]:
    padded = f"^{word}$" if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies in each language: a row of ``scores`` for each word, and one for each character n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    @classmethod
    def of(cls, words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]) -> LanguageModel:
        """From counts by language; n-grams of each size are as likely together as all words."""
        languages = sorted(words)
        tables = [words, *({k: {g: n for g, n in grams.get(k, {}).items() if len(g) == size} for k in languages} for size in range(1, LONGEST_GRAM + 1))]
        places, scores = [], [np.empty((0, len(languages)))]
        for table in tables:
            known = {key: place for place, key in enumerate(dict.fromkeys(key for k in languages for key in table[k]))}
            counts = np.zeros((len(known), len(languages)))
            for column, k in enumerate(languages):
                counts[[known[key] for key in table[k]], column] = list(table[k].values())
            before = sum(map(len, scores))
            places.append({key: place + before for key, place in known.items()})
            scores.append(np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(known))))
        return cls(languages, places[0], {k: v for table in places[1:] for k, v in table.items()}, np.concatenate(scores))


class _Places(dict):
    """The row of each word in a table of scores; a new word is scored when first asked for."""

    def __init__(self, score, width: int):
        super().__init__()
        self.score, self.table = score, np.empty((1024, width))

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        if place == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[place] = self.score(word)
        return place


class LanguageReader:
    """Scores texts by a model, remembering up to about ``REMEMBERED_WORDS`` words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places = _Places(self._score, len(model.languages))

    def _score(self, word: str) -> np.ndarray:
        model = self.model
        if word in model.words:
            return model.scores[model.words[word]]
        for size in range(LONGEST_GRAM, 0, -1):
            known = [model.grams[g] for g in _grams(word, size) if g in model.grams]
            if known:
                return model.scores[known].mean(axis=0)
        return np.zeros(len(model.languages))

    def read(self, text: str | None) -> tuple[str | None, float]:
        """The likeliest language and its probability among the known ones; None if none is known."""
        words = _LETTERS.findall((text or "").lower())
        if not words:
            return UNDETERMINED, 0.0
        if not self.model.languages:
            return None, 0.0
        if len(self.places) > REMEMBERED_WORDS:
            self.places = _Places(self._score, len(self.model.languages))
        counts = Counter(words)
        places = np.fromiter(map(self.places.__getitem__, counts), np.int64, len(counts))
        total = np.fromiter(counts.values(), float, len(counts)) @ self.places.table[places]
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _counted(rows: Iterator[tuple[str, Iterator[str], int]]) -> pa.RecordBatch:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, parts, n in rows:
        for part in parts:
            counts[lang][part] += n
    flat = [(lang, part, n) for lang, of in counts.items() for part, n in of.items()]
    columns = list(zip(*flat)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "part", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist())
        yield _counted((lang, _LETTERS.findall(text.lower()), 1) for lang, text in texts)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = lambda word: (gram for size in range(1, LONGEST_GRAM + 1) for gram in _grams(word, size))
    for batch in batches:
        words = zip(*(batch.column(c).to_pylist() for c in ("lang", "part", "n")))
        yield _counted((lang, grams(word), n) for lang, word, n in words)


def learn_languages(labelled: DataFrame) -> Broadcast:
    """Learn from ``text`` and ``lang``; rows that lack either are left out.

    Reads about ``SAMPLED_TEXTS`` whole texts of each language, chosen by a hash of the text, and keeps all
    their words, so the model does not grow with the table.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (share < SAMPLED_TEXTS / n))
    total = lambda counts: counts.groupBy("lang", "part").agg(F.sum("n").alias("n"))
    words = materialize(total(rows.where(wanted).mapInArrow(_word_counts, _COUNTS)), labelled.sparkSession, "words")
    grams = total(words.repartition(labelled.sparkSession.sparkContext.defaultParallelism).mapInArrow(_gram_counts, _COUNTS))
    tables = []
    for counts in (words, grams):
        tables.append(defaultdict(dict))
        for lang, part, n in zip(*(column.to_pylist() for column in counts.toArrow().columns)):
            tables[-1][lang][part] = n
    return labelled.sparkSession.sparkContext.broadcast(LanguageModel.of(*tables))


def identified(text: Column, model: Broadcast) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text; ``und`` and 0 if it is null or has no letters.

    A model without languages gives texts with letters a null ``lang``. What a task remembers is freed when it ends.
    """
    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = LanguageReader(model.value)
        for texts in batches:
            found = [reader.read(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
            )
    return identify(text.cast("string"))


def learnt_and_held_out(documents: DataFrame) -> tuple[Column, DataFrame]:
    """Whether a document is held out (a fourth, by checksum of its id), and those to learn from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return held_out, documents.where(~held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three fourths of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out, known = learnt_and_held_out(documents)
    found = documents.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), learn_languages(known)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
