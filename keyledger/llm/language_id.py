"""Languages of texts, and their shares where a text mixes several.

Every training text is counted: for each language, how often each run of three
bytes occurs in its words.  A word's likelihood in a language follows from its
runs.  Expectation maximisation then finds the shares of the languages that
make a text's words likeliest, and the set of languages is the one whose
likelihood, less a penalty for each further language, is highest.

The model is one table with :data:`BUCKETS` numbers for each language, whatever
the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import Texts, Words, chunks

#: Runs of three bytes are dealt by hash over this many counters.
BUCKETS = 1 << 16

#: Added to every counter, so that unseen runs are unlikely but not impossible.
SMOOTHING = 0.5

#: Steps of expectation maximisation.
ROUNDS = 20

#: A further language must raise the log likelihood by this many times the logarithm of the number of words.
PENALTY = 2.0

#: Languages with less than this share of a text are not considered for its set.
LEAST_SHARE = 0.01

#: The prediction for a text without a letter.
UNDETERMINED = "und"

#: What is no part of a word: all of ASCII but its small letters.
_NO_LETTER = np.zeros(256, dtype=bool)
_NO_LETTER[:128] = True
_NO_LETTER[97:123] = False

_BLOCK = 1 << 18
_LANGUAGES_HELD = 64


def _runs(words: Words, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Counters of the three-byte runs in words ``a`` to ``b``, one run around each byte, and where each word's start."""
    low = int(words.start[a])
    data = words.texts.data[low : words.end[b - 1]].astype(np.uint32)
    start, end = words.start[a:b] - low, words.end[a:b] - low
    before, after = np.append(np.uint32(32), data[:-1]), np.append(data[1:], np.uint32(32))
    before[start], after[end - 1] = 32, 32
    hashes = (before << np.uint32(16) | data << np.uint32(8) | after) * np.uint32(0x9E3779B1) >> np.uint32(16)
    lengths = end - start
    return hashes[~_NO_LETTER[data]].astype(np.int64), np.cumsum(lengths) - lengths


def _blocks(words: Words) -> Iterator[tuple[int, int]]:
    """Ranges of words with about :data:`_BLOCK` bytes each."""
    a = 0
    while a < len(words):
        b = max(a + 1, int(np.searchsorted(words.end, words.start[a] + _BLOCK, side="right")))
        yield a, b
        a = b


@dataclass(frozen=True)
class LanguageModel:
    """``table[l]`` has the log probability of each run in ``languages[l]``; ``prior[l]`` is its share of training texts."""

    languages: tuple[str, ...]
    table: np.ndarray
    prior: np.ndarray

    def word_likelihoods(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each language (row) and word, the likelihood as a share of the word's highest, and the log of the latter."""
        found = np.empty((len(self.languages), len(words)), dtype=np.float32)
        for a, b in _blocks(words):
            runs, first = _runs(words, a, b)
            for row, logs in zip(found, self.table):
                row[a:b] = np.add.reduceat(logs[runs], first)
        top = found.max(axis=0)
        return np.exp(found - top), top

    def mixtures(self, texts: Texts) -> np.ndarray:
        """For each text (row) and language, its share of the text's words; 0 throughout for a text without words."""
        words = texts.lowered().words(_NO_LETTER)
        out = np.zeros((len(texts), len(self.languages)))
        held = np.flatnonzero(words.counts())
        if not len(held):
            return out
        likelihoods, _ = self.word_likelihoods(words)
        counts = words.counts()[held]
        shares = _fitted(likelihoods, counts, np.repeat(self.prior[:, None], len(held), axis=1))
        out[held, shares.argmax(axis=0)] = 1
        mixed = np.flatnonzero((shares >= LEAST_SHARE).sum(axis=0) > 1)
        if len(mixed):
            inside = np.zeros(len(held), dtype=bool)
            inside[mixed] = True
            out[held[mixed]] = _selected(likelihoods[:, np.repeat(inside, counts)], counts[mixed], shares[:, mixed]).T
        return out


def _fitted(likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shares (languages by texts) that expectation maximisation reaches from ``shares``; those at 0 stay there."""
    first, start = np.cumsum(counts) - counts, shares
    for _ in range(ROUNDS):
        parts = likelihoods * np.repeat(shares.astype(np.float32), counts, axis=1)
        parts /= np.maximum(parts.sum(axis=0), np.float32(1e-30))
        # The starting shares count as one word more, which settles texts of a few words that fit several languages.
        shares = (np.add.reduceat(parts, first, axis=1) + start) / (counts + 1)
    return shares


def _selected(likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shares over the set of languages with the highest penalised likelihood, from the sets of a text's foremost ones."""
    first = np.cumsum(counts) - counts
    place = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    best, chosen = np.full(len(counts), -np.inf), shares
    for size in range(1, int((shares >= LEAST_SHARE).sum(axis=0).max()) + 1):
        inside = np.where(place < size, shares, 0)
        fitted = _fitted(likelihoods, counts, inside / inside.sum(axis=0))
        mixed = (likelihoods * np.repeat(fitted.astype(np.float32), counts, axis=1)).sum(axis=0)
        value = np.add.reduceat(np.log(np.maximum(mixed, 1e-30)), first) - PENALTY * (size - 1) * np.log(counts + 1)
        better = value > best
        best, chosen = np.where(better, value, best), np.where(better, fitted, chosen)
    return chosen


def _run_counts(docs: DataFrame) -> DataFrame:
    """How often each run occurs in the texts of each language: lang, run, n; run -1 counts the texts."""

    def flushed(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, n in held.items():
            runs = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs - 1), pa.array(n[runs])], names=["lang", "run", "n"])
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part, texts in chunks(batches, "text"):
            words, langs = texts.lowered().words(_NO_LETTER), part.column("lang").dictionary_encode()
            of_text, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
            if len(held) > _LANGUAGES_HELD:
                yield from flushed(held)
            counters = [held.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64)) for lang in names]
            for n, texts_of_lang in zip(counters, np.bincount(of_text, minlength=len(names))):
                n[0] += texts_of_lang
            of_word = np.repeat(of_text, words.counts())
            for a, b in _blocks(words):
                runs, first = _runs(words, a, b)
                codes = np.repeat(of_word[a:b], np.diff(np.append(first, len(runs))))
                for code in np.unique(of_word[a:b]):
                    counters[code][1:] += np.bincount(runs[codes == code], minlength=BUCKETS)
        yield from flushed(held)

    return docs.select("lang", "text").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> LanguageModel:
    """Count the texts of ``docs`` (text, lang); rows without text or language are left out."""
    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    table = _run_counts(rows).toArrow()
    found = table.column("lang").combine_chunks().dictionary_encode()
    names = found.dictionary.to_pylist()
    order = sorted(range(len(names)), key=lambda i: names[i])
    counts = np.zeros((len(names), BUCKETS + 1))
    counts[found.indices.to_numpy(), table.column("run").to_numpy() + 1] = table.column("n").to_numpy()
    counts = counts[order]
    texts, runs = counts[:, 0], counts[:, 1:] + SMOOTHING
    # A byte lies in three runs, so each of them counts for a third.
    logs = np.log(runs / runs.sum(axis=1, keepdims=True)) / 3
    return LanguageModel(tuple(names[i] for i in order), logs.astype(np.float32), texts / max(texts.sum(), 1))


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of whole texts: doc_id, lang_pred, score, languages.

    ``languages`` lists the languages of a text with their shares of its
    words, largest first; ``lang_pred`` is the first of them and ``score`` its
    share.  A text that is null or has no letter, and any text if the model
    knows no language, gets ``und``, score 0 and an empty list.  Null ids and
    repeated rows are kept, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part, texts in chunks(batches, "text"):
            shares = m.mixtures(texts) if m.languages else np.zeros((len(texts), 0))
            shares[~part.column("has_letter").to_numpy(zero_copy_only=False)] = 0
            order = np.argsort(-shares, axis=1, kind="stable")
            ranked = np.take_along_axis(shares, order, axis=1)
            held = ranked > 0
            top = np.where(held.any(axis=1), order[:, 0] if shares.shape[1] else 0, len(m.languages))
            score = np.minimum(ranked.max(axis=1, initial=0), 1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(held.sum(axis=1))).astype(np.int32)),
                pa.StructArray.from_arrays([names.take(pa.array(order[held])), pa.array(ranked[held])], names=["lang", "share"]),
            )
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(top)), pa.array(score), lists], names=["doc_id", "lang_pred", "score", "languages"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model of three quarters of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = detect(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
