"""Score texts with an n-gram model whose counts lie in a log-frequency Bloom filter.

Counts are taken over all training texts, and every word, pair and triple that
occurs in them is kept.  Counts of pairs and triples are quantised on a
logarithmic scale.

Texts are dealt over groups of bounded size.  Each group asks once for every
n-gram in it, and the requests of all groups meet by the n-gram's hash, where
the occurrences in training texts are added up.  Frequent n-grams, whose number
has a fixed bound, go into a Bloom filter that every task gets: one of level q
is in it q times, as (n-gram, 1) to (n-gram, q), and a reader asks for level
after level until one is missing, so a false answer is rare and mostly only one
level off.  The others, whose number grows with the corpus, are answered to the
groups that asked, one byte each; so no process holds more when the corpus grows.
Each text is then stored with its words' counts and its pairs' and triples' levels.

A token's probability mixes the share of its triple, its pair and its word;
weights come from expectation maximisation over all training tokens, which are
tallied by how the three shares relate, so that each round reads a small table.
Words never seen share the mass that absolute discounting frees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import Texts, chunks, mix
from keyledger.sources.storage import materialize, run_folder

#: The closing token of every text.
END = np.uint64(0x5BF03635F0A31FB1)

#: A pair or triple is frequent when it occurs at least once in so many bytes of text; at most as many are frequent.
FREQUENT_BYTES = 1 << 22

#: Counts of one level differ by less than this factor.
LEVEL_RATIO = 2**0.25

#: Hash functions and bits per entry of the filter: one probe in about 1,700 for an absent entry is answered wrongly.
PROBES, BITS_PER_ENTRY = 8, 16

#: Training tokens are tallied together when their shares relate alike, up to this many steps for each doubling.
TALLY_STEPS = 4

#: Steps to either side of equal shares; more than any count of tokens needs.
_MOST_STEPS = 50 * TALLY_STEPS

#: N-grams that are looked up in the filter together.
_LOOKUP = 1 << 18

#: Bytes of text that ask for their n-grams together.
GROUP_BYTES = 8 << 20

#: Bytes of text whose n-grams are counted together.
COUNTED_BYTES = 8 << 20

#: Bits of the hash of a pair or triple that count: so many that mix-ups are far rarer than the filter's wrong answers.
_KEPT_BITS = np.uint64(2**64 - 2**16)


def levels_of(counts: np.ndarray, least: float) -> np.ndarray:
    """Levels of counts from ``least`` on, the lowest being 1."""
    return 1 + np.floor(np.log(np.maximum(counts / least, 1)) / math.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def counts_of(levels: np.ndarray, least: float) -> np.ndarray:
    """The least count that each level stands for, 0 for level 0."""
    return np.where(levels > 0, least * LEVEL_RATIO ** (levels - 1.0), 0.0)


class LogFrequencyFilter:
    """Levels of n-grams (64-bit hashes) in a Bloom filter."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, least: float) -> None:
        self.least = least
        levels = levels_of(counts, least)
        self.top = int(levels.max(initial=0))
        self.table = np.zeros(max(128, BITS_PER_ENTRY * int(levels.sum()) // 8), dtype=np.uint8)
        for level in range(1, self.top + 1):
            held = ngrams[levels >= level]
            for probe in range(PROBES):
                byte, bit = self._place(held, level, probe)
                np.bitwise_or.at(self.table, byte, np.uint8(1) << bit)

    def _place(self, ngrams: np.ndarray, level: int, probe: int) -> tuple[np.ndarray, np.ndarray]:
        at = mix(ngrams + np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(32)
        at = at * np.uint64(8 * len(self.table)) >> np.uint64(32)
        return at >> np.uint64(3), (at & np.uint64(7)).astype(np.uint8)

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it is not held: the last one before a probe fails."""
        out, going = np.zeros(len(ngrams), dtype=np.int64), np.arange(len(ngrams))
        for level in range(1, self.top + 1):
            for probe in range(PROBES):
                byte, bit = self._place(ngrams[going], level, probe)
                going = going[self.table[byte] >> bit & 1 == 1]
            out[going] = level
            if not len(going):
                break
        return out

    def count(self, levels: np.ndarray) -> np.ndarray:
        """The least count that a level stands for, 0 for level 0."""
        return counts_of(levels, self.least)


@dataclass
class Tokens:
    """Token hashes of a chunk, each text's words and its end, with the place of each token in its text."""

    hashes: np.ndarray
    bounds: np.ndarray
    place: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    words = texts.lowered().words()
    bounds = words.bounds + np.arange(len(texts) + 1)
    hashes = np.insert(words.hashes(), words.bounds[1:], END)
    return Tokens(hashes, bounds, np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds)))


def ngrams_of(tokens: Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """For pairs and triples: (places of their last tokens, hashes)."""
    h, last = tokens.hashes, mix(tokens.hashes)
    pair = mix(h[:-1] * np.uint64(3) + last[1:])
    triple = mix(h[:-2] * np.uint64(5) + pair[1:])
    second, third = np.flatnonzero(tokens.place >= 1), np.flatnonzero(tokens.place >= 2)
    return [(second, pair[second - 1] & _KEPT_BITS), (third, triple[third - 2] & _KEPT_BITS)]


def _packed(x: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones and so on, which compresses well when they ascend."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def _bounds(items: np.ndarray, parts: int) -> np.ndarray:
    """Where the hashes (ascending) of each part start, and the end; ``parts`` is a power of two."""
    bits = parts.bit_length() - 1
    return np.searchsorted(items >> np.uint64(1) >> np.uint64(63 - bits), np.arange(parts + 1, dtype=np.uint64))


def _distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs."""
    x = np.sort(x)
    first = np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)])
    return x[first], np.diff(np.append(first, len(x)))


def _places(items: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Where each of ``x`` is in ``items`` (ascending); looked up in order, which is faster in a long list."""
    order, places = np.argsort(x), np.empty(len(x), dtype=np.int64)
    places[order] = np.searchsorted(items, x[order])
    return places


def _parts(group: pa.Table) -> list[tuple[pa.RecordBatch, Tokens]]:
    """A group of texts in parts of bounded size, so that only hashes are held for the whole group."""
    return [(rows, tokens_of(texts)) for rows, texts in chunks(group.to_batches(), "text")]


def _hashes(parts: list[tuple[pa.RecordBatch, Tokens]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and of all pairs and triples."""
    return np.concatenate([t.hashes for _, t in parts]), np.concatenate([h for _, t in parts for _, h in ngrams_of(t)])


def _requests(texts: DataFrame, parts: int) -> DataFrame:
    """Distinct words and n-grams of each group of texts with their counts in its training texts, cut into ``parts`` by hash."""

    def learned_times(items: np.ndarray, learned: np.ndarray) -> np.ndarray:
        found, n = _distinct(learned)
        times = np.zeros(len(items), dtype=np.uint32)
        times[np.searchsorted(items, found)] = n
        return times

    def ask(group: pa.Table) -> pa.Table:
        held = _parts(group)
        learned = [np.repeat(rows.column("learned").to_numpy(zero_copy_only=False), np.diff(t.bounds)) for rows, t in held]
        words, ngrams = _hashes(held)
        of_words, of_ngrams = np.concatenate(learned), np.concatenate([x[at] for x, (_, t) in zip(learned, held) for at, _ in ngrams_of(t)])
        of_words, of_ngrams = words[of_words], ngrams[of_ngrams]
        (words, _), (ngrams, _) = _distinct(words), _distinct(ngrams)
        word_n, ngram_n = learned_times(words, of_words), learned_times(ngrams, of_ngrams)
        by_word, by_ngram = _bounds(words, parts), _bounds(ngrams, parts)
        used = np.flatnonzero(np.diff(by_word) + np.diff(by_ngram))
        cut = lambda x, bounds: pa.array([_packed(x[bounds[i] : bounds[i + 1]]) for i in used], pa.binary())
        columns = {
            "part": pa.array(used.astype(np.int32)),
            "asker": pa.array(np.full(len(used), group.column("asker")[0].as_py())),
            "words": cut(words, by_word),
            "word_n": cut(word_n, by_word),
            "ngrams": cut(ngrams, by_ngram),
            "ngram_n": cut(ngram_n, by_ngram),
        }
        return pa.table(columns)

    return texts.groupBy("asker").applyInArrow(ask, "part int, asker long, words binary, word_n binary, ngrams binary, ngram_n binary")


def _added(items: list[bytes], n: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct items of all askers and their counts, and the items of each asker."""
    held = [_unpacked(x, np.uint64) for x in items]
    item, _ = _distinct(np.concatenate(held))
    counts = np.zeros(len(item), dtype=np.int64)
    for x, times in zip(held, n):
        counts[np.searchsorted(item, x)] += _unpacked(times, np.uint32)
    return item, counts, held


_ANSWERS = "asker long, part int, words binary, levels binary, tokens long, types long, once long, twice long, ngrams binary, counts binary"


def _answers(requests: DataFrame, least: int) -> DataFrame:
    """To each asker the exact counts of its words and the levels of its rarer n-grams.

    A row without asker for each part has the part's sums, and its n-grams
    that occur ``least`` times or more, which are answered with 0.
    """

    def answer(part: pa.Table) -> pa.Table:
        column = lambda name: part.column(name).to_pylist()
        words, word_n, words_of = _added(column("words"), column("word_n"))
        ngrams, ngram_n, ngrams_of_asker = _added(column("ngrams"), column("ngram_n"))
        often = ngram_n >= least
        levels = np.where((ngram_n > 0) & ~often, levels_of(ngram_n, 1.0), 0).astype(np.uint8)
        askers, nth = column("asker"), part.column("part")[0].as_py()
        none = [None] * len(askers)
        sums = {"tokens": int(word_n.sum()), "types": int((word_n > 0).sum()), "once": int((word_n == 1).sum()), "twice": int((word_n == 2).sum())}
        columns = {
            "asker": pa.array([*askers, None], pa.int64()),
            "part": pa.array([nth] * (len(askers) + 1), pa.int32()),
            "words": pa.array([*(_packed(word_n[np.searchsorted(words, x)]) for x in words_of), None], pa.binary()),
            "levels": pa.array([*(levels[np.searchsorted(ngrams, x)].tobytes() for x in ngrams_of_asker), None], pa.binary()),
            **{name: pa.array([*none, n], pa.int64()) for name, n in sums.items()},
            "ngrams": pa.array([*none, ngrams[often].tobytes()], pa.binary()),
            "counts": pa.array([*none, ngram_n[often].tobytes()], pa.binary()),
        }
        return pa.table(columns)

    return requests.groupBy("part").applyInArrow(answer, _ANSWERS)


def _counted(texts: DataFrame, answers: DataFrame, frequent: LogFrequencyFilter, rare: int, kind: type) -> DataFrame:
    """Each text with a number for each token: its word's count, and the levels of the pair and triple that it ends.

    Levels up to ``rare`` are those of the answers, higher ones those of the
    filter, counted on.  Word counts are of type ``kind``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def cells(x: np.ndarray, bounds: np.ndarray) -> pa.Array:
        offsets = (bounds * x.itemsize).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(x)]).cast(pa.binary())

    def count(group: pa.Table, answers: pa.Table) -> pa.Table:
        held, answers = _parts(group), answers.sort_by("part")
        (words, _), (ngrams, _) = map(_distinct, _hashes(held))
        counts = np.concatenate([_unpacked(x, np.int64) for x in answers.column("words").to_pylist()]).astype(kind)
        levels = np.frombuffer(b"".join(answers.column("levels").to_pylist()), dtype=np.uint8).copy()
        for a in range(0, len(levels), _LOOKUP):
            asked = a + np.flatnonzero(levels[a : a + _LOOKUP] == 0)
            found = shared.value.levels(ngrams[asked])
            levels[asked] = np.where(found > 0, rare + found, 0)
        out = []
        for rows, tokens in held:
            ends = np.zeros((2, len(tokens.hashes)), dtype=np.uint8)
            for row, (at, hashes) in zip(ends, ngrams_of(tokens)):
                row[at] = levels[_places(ngrams, hashes)]
            columns = [counts[_places(words, tokens.hashes)], *ends]
            out.append(pa.table([rows.column("doc_id"), rows.column("learned"), *(cells(x, tokens.bounds) for x in columns)], ["doc_id", "learned", "words", "pairs", "triples"]))
        return pa.concat_tables(out)

    schema = "doc_id long, learned boolean, words binary, pairs binary, triples binary"
    return texts.groupBy("asker").cogroup(answers.groupBy("asker")).applyInArrow(count, schema)


@dataclass(frozen=True)
class Model:
    """What scores counted texts; ``tokens`` and ``types`` are those of all training texts, ``counts`` those of each level."""

    tokens: int
    types: int
    discount: float
    counts: np.ndarray
    kind: type
    pair_weights: tuple[float, float] = (1.0, 0.0)
    triple_weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Counted texts in parts of bounded size: rows, bounds of their tokens, word counts, and counts of pairs and triples."""
        for rows, words in chunks(batches, "words"):
            levels = [np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype=np.uint8) for c in ("pairs", "triples")]
            yield rows, words.offsets // np.dtype(self.kind).itemsize, words.data.view(self.kind).astype(np.int64), self.counts[np.stack(levels)]

    def shares(self, bounds: np.ndarray, counts: np.ndarray, ngrams: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For each token the shares of word, pair and triple and what its history allows.

        ``own`` is 1 to leave the token itself out of all counts.
        """
        place = np.arange(len(counts)) - np.repeat(bounds[:-1], np.diff(bounds))
        pair, triple = ngrams
        before = np.where(place > 0, np.append(0, counts[:-1]), 0)
        history = np.where(place > 1, np.append(0, pair[:-1]), 0)
        share = lambda n, of: np.clip(np.divide(n - own, of - own, out=np.zeros(len(n)), where=of > own), 0, 1)
        unseen = self.discount * max(self.types, 1) / max(self.tokens, 1)
        word = np.where(counts > 0, np.maximum(counts - own - self.discount, 0) / max(self.tokens, 1), unseen)
        return np.stack([word, share(pair, before), share(triple, history)]), 1 * (before > 0) + (history > 0)

    def probabilities(self, shares: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """The mixture of shares that each token's history allows."""
        weights = np.array([[1.0, 0, 0], [*self.pair_weights, 0], self.triple_weights])
        return (weights[kind].T * shares).sum(axis=0)


def _weighted(model: Model, counted: DataFrame) -> Model:
    """The model with the weights under which all training tokens are likeliest, each left out of its own counts.

    Only the ratios of a token's shares matter.  Tokens are tallied by both
    ratios, and each tally keeps the mean ratios of its tokens; the number of
    tallies has a fixed bound.
    """
    side = 2 * _MOST_STEPS + 2

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 2 * side * side))
        for _, bounds, counts, ngrams in model.read(batches):
            shares, kind = model.shares(bounds, counts, ngrams, own=1)
            shares, kind = shares[:, kind > 0], kind[kind > 0]
            ratios = shares[1:] / np.maximum(shares[0], 0.5 / max(model.tokens, 1))
            ratios[1, kind == 1] = 0
            steps = np.round(TALLY_STEPS * np.log2(ratios, out=np.zeros(ratios.shape), where=ratios > 0))
            steps = np.where(ratios > 0, np.clip(steps, -_MOST_STEPS, _MOST_STEPS) + _MOST_STEPS + 1, 0).astype(np.int64)
            at = ((kind - 1) * side + steps[0]) * side + steps[1]
            for total, x in zip(sums, (None, *ratios)):
                total += np.bincount(at, weights=x, minlength=len(total))
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *sums[:, used])], names=["tally", "n", "pair", "triple"])

    tallies = counted.where("learned").mapInArrow(tally, "tally long, n double, pair double, triple double")
    found = tallies.groupBy("tally").agg(*[F.sum(c).alias(c) for c in ("n", "pair", "triple")]).toArrow()
    at, n, pair, triple = (found.column(c).to_numpy() for c in ("tally", "n", "pair", "triple"))
    shares, fitted = np.stack([np.ones(len(n)), pair / n, triple / n]), []
    for parts in (2, 3):
        mine = at // (side * side) == parts - 2
        x, times, weights = shares[:parts, mine], n[mine], np.full(parts, 1 / parts)
        for _ in range(30 if x.shape[1] else 0):
            mixed = weights[:, None] * x
            weights = (mixed / mixed.sum(axis=0)) @ times / times.sum()
        weights = np.maximum(weights, 0.01)
        fitted.append(tuple((weights / weights.sum()).tolist()))
    return replace(model, pair_weights=fitted[0], triple_weights=fitted[1])


def score(docs: DataFrame, learned: Column) -> tuple[DataFrame, Model]:
    """Log10 probabilities of whole texts under a model of those for which ``learned`` is true.

    Returns doc_id, learned, n_tokens, n_known, base_score, score for each row
    of ``docs`` (doc_id, text), and the model.  ``n_known`` counts tokens that
    occur in training texts.  ``base_score`` is that of single tokens with one
    added to every count, ``score`` the model's.  A null text counts as empty,
    which is one closing token; null ids and repeated rows are kept, other
    columns are ignored, and a null ``learned`` is false.  An empty table has
    no scores.  Writes the answers to the texts' requests and the counted texts
    as tables under the session's shared folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = rows.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 2), F.lit(0)).alias("n")).first().n
    groups, parts = math.ceil(size / GROUP_BYTES) or 1, 1 << max(0, math.ceil(math.log2(max(1, size / COUNTED_BYTES))))
    least = max(2, math.ceil(size / FREQUENT_BYTES))
    texts = rows.withColumn("asker", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    folder = run_folder(spark, "lm-scoring")
    made = materialize(_answers(_requests(texts, parts), least), f"{folder}/answers")
    answers = made.where("asker is not null").select("asker", "part", "words", "levels")

    sums = made.where("asker is null").select("tokens", "types", "once", "twice", "ngrams", "counts").toArrow()
    tokens, types, once, twice = (sum(sums.column(c).to_pylist()) for c in ("tokens", "types", "once", "twice"))
    often = [np.frombuffer(b"".join(sums.column(c).to_pylist()), dtype=kind) for c, kind in (("ngrams", np.uint64), ("counts", np.int64))]
    discount = once / (once + 2 * twice) if once and twice else 0.5
    frequent, rare = LogFrequencyFilter(*often, float(least)), int(levels_of(np.array(least - 1), 1.0))
    counts = np.append(counts_of(np.arange(rare + 1), 1.0), frequent.count(np.arange(1, frequent.top + 1)))
    kind = np.uint32 if tokens < 2**32 else np.uint64
    counted = _counted(texts, answers, frequent, rare, kind)
    counted.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    model = _weighted(Model(tokens, types, discount, np.ceil(counts - 1e-6), kind), counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, counts, ngrams in model.read(batches):
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
            columns = {
                "doc_id": rows.column("doc_id"),
                "learned": rows.column("learned"),
                "n_tokens": np.diff(bounds),
                "n_known": total(counts > 0),
                "base_score": total(np.log10((counts + 1) / (model.tokens + model.types + 1))),
                "score": total(np.log10(model.probabilities(*model.shares(bounds, counts, ngrams)))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    return counted.mapInArrow(run, schema), model


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of six sevenths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores, model = score(docs, ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
