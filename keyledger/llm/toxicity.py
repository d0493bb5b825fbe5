"""Score texts for toxicity with a small bidirectional gated recurrent network.

A text is read in overlapping windows of words.  A word enters as two
embeddings, one of the word and one of its first characters (the mean over
prefixes of several lengths), so that unseen forms of a known stem count too.
One recurrent layer reads a window forwards, one backwards; attention weighs
their states, and the text's score comes from its most toxic window.

The network is trained in numpy from a bounded sample of labelled documents.
A label holds for a document, not for a window: in every round the window
that scores highest now stands for its document.  Documents are then scored
where they lie, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import Texts, chunks, span_hashes, texts_of

#: Words of a window; each starts half a window after the last.
WINDOW_WORDS = 64

#: Labelled documents from which the network learns, of each class at most.
SAMPLE_TOXIC, SAMPLE_OTHER = 1000, 2000

#: Bytes of the prefixes whose embeddings stand for a word's characters.
PREFIXES = (4, 5, 6, 7, 8)

#: A missed toxic document counts as much as this many clean ones that are taken for toxic.
MISSED_WEIGHT = 3

#: Windows that are read side by side.
_BLOCK = 4096

_BUCKETS, _WIDTH, _STATE = 1 << 16, 4, 8
_ROUNDS, _EPOCHS, _BATCH, _STEPS, _RATE, _TABLE_RATE = 3, 3, 128, 300, 0.01, 0.003


@dataclass
class Windows:
    """Windows over the distinct words of some texts."""

    features: np.ndarray  # of each distinct word: its bucket and those of its prefixes
    words: np.ndarray  # window by place: number of a distinct word, or -1 after the text's end
    text: np.ndarray  # of each window

    def take(self, which: np.ndarray | slice) -> Windows:
        return Windows(self.features, self.words[which], self.text[which])


def windows_of(texts: Texts) -> Windows:
    words = texts.lowered().words()
    _, first, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
    order = np.argsort(first)
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    start, end = words.start[first[order]], words.end[first[order]]
    spans = [span_hashes(words.texts.data, start, np.minimum(start + n, end)) for n in (1 << 40, *PREFIXES)]
    features = np.stack([(s % np.uint64(_BUCKETS)).astype(np.int64) for s in spans], axis=1)
    counts, half = words.counts(), WINDOW_WORDS // 2
    n = np.maximum(1, -(-(counts - half) // half))
    text = np.repeat(np.arange(len(texts)), n)
    at = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * half
    places = at[:, None] + np.arange(WINDOW_WORDS)
    inside = places < counts[text][:, None]
    held = np.append(number[where], 0).astype(np.int32)
    return Windows(features, np.where(inside, held[np.minimum(words.bounds[text][:, None] + places, len(held) - 1)], np.int32(-1)), text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name, the forward pass and its gradients."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"word": draw(_BUCKETS, _WIDTH, scale=0.05), "chars": draw(_BUCKETS, _WIDTH, scale=0.05)}
        for way in ("forth", "back"):
            self.p |= {
                f"{way}_in": draw(2 * _WIDTH, 3 * _STATE, scale=0.4),
                f"{way}_bias": np.zeros(3 * _STATE, np.float32),
                f"{way}_state": draw(_STATE, 3 * _STATE, scale=0.3),
            }
        self.p |= {"attend": draw(2 * _STATE, scale=0.1), "out": draw(2 * _STATE, scale=0.3), "out_bias": np.zeros(1, np.float32)}
        self.scale = np.array([1.0, 0.0])

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Vectors of distinct words, and one of zeros for places after a text's end."""
        x = np.concatenate([self.p["word"][features[:, 0]], self.p["chars"][features[:, 1:]].mean(axis=1)], axis=1)
        return np.append(x, np.zeros((1, x.shape[1]), np.float32), axis=0)

    def _read(self, way: str, gates: np.ndarray, words: np.ndarray, keep: list | None) -> np.ndarray:
        steps = range(words.shape[1]) if way == "forth" else range(words.shape[1] - 1, -1, -1)
        h, u = np.zeros((len(words), _STATE), np.float32), self.p[f"{way}_state"]
        out = np.empty((words.shape[1], len(words), _STATE), np.float32)
        for t in steps:
            x, s, inside = gates[words[:, t]], h @ u, (words[:, t] >= 0)[:, None]
            zr = _sigmoid(x[:, : 2 * _STATE] + s[:, : 2 * _STATE])
            z, r = zr[:, :_STATE], zr[:, _STATE:]
            n = np.tanh(x[:, 2 * _STATE :] + r * s[:, 2 * _STATE :])
            new = np.where(inside, n + z * (h - n), h)
            if keep is not None:
                keep.append((t, h, z, r, n, s[:, 2 * _STATE :], inside))
            out[t] = h = new
        return out

    def logits(self, windows: Windows, keep: dict | None = None) -> np.ndarray:
        x = self.inputs(windows.features)
        states = []
        for way in ("forth", "back"):
            steps = None if keep is None else keep.setdefault(way, [])
            states.append(self._read(way, x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"], windows.words, steps))
        h = np.concatenate(states, axis=2)
        score = np.where(windows.words.T >= 0, h @ self.p["attend"], np.float32(-30))
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * h).sum(axis=0)
        if keep is not None:
            keep |= {"x": x, "h": h, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["out_bias"][0]

    def gradients(self, windows: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        keep: dict = {}
        error = ((_sigmoid(self.logits(windows, keep)) - labels) / len(labels)).astype(np.float32)
        h, weight, x = keep["h"], keep["weight"], keep["x"]
        g = {"out": keep["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        to_weight = (h * pooled).sum(axis=2)
        score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbk->k", score, h)
        to_h = weight[:, :, None] * pooled + score[:, :, None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for k, way in enumerate(("forth", "back")):
            u, carried = self.p[f"{way}_state"], 0
            state, gates = np.zeros_like(u), np.zeros((len(x), 3 * _STATE), np.float32)
            for t, before, z, r, n, s, inside in reversed(keep[way]):
                d = to_h[t, :, k * _STATE : (k + 1) * _STATE] + carried
                new = d * inside
                dn = new * (1 - z) * (1 - n * n)
                dz, dr = new * (before - n) * z * (1 - z), dn * s * r * (1 - r)
                back = np.concatenate([dz, dr, dn * r], axis=1)
                carried = new * z + d * ~inside + back @ u.T
                state += before.T @ back
                np.add.at(gates, windows.words[:, t], np.concatenate([dz, dr, dn], axis=1))
            gates[-1] = 0
            g |= {f"{way}_state": state, f"{way}_in": x.T @ gates, f"{way}_bias": gates.sum(axis=0)}
            to_x += gates @ self.p[f"{way}_in"].T
        f = windows.features
        g["word"], g["chars"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["chars"])
        np.add.at(g["word"], f[:, 0], to_x[:-1, :_WIDTH])
        for k in range(1, f.shape[1]):
            np.add.at(g["chars"], f[:, k], to_x[:-1, _WIDTH:] / len(PREFIXES))
        return g

    def text_logits(self, windows: Windows, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each text its highest window's logit and number."""
        blocks = range(0, len(windows.text), _BLOCK)
        logits = np.concatenate([self.logits(_compact(windows.take(slice(a, a + _BLOCK)))) for a in blocks]) if len(blocks) > 2 else self.logits(windows)
        order = np.lexsort((-logits, windows.text))
        top = order[np.searchsorted(windows.text[order], np.arange(texts))]
        return logits[top], top

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale[0] * logits + self.scale[1])

    def text_scores(self, texts: Texts) -> np.ndarray:
        """The score of each text; 0 without a word, since nothing in it can be toxic."""
        windows = windows_of(texts)
        logits, top = self.text_logits(windows, len(texts))
        return np.where((windows.words[top] < 0).all(axis=1), 0, self.scores(logits))


def _compact(windows: Windows) -> Windows:
    """With features of the words that occur only."""
    used, where = np.unique(windows.words, return_inverse=True)
    where = where.reshape(windows.words.shape)
    return Windows(windows.features[used[1:]], where - 1, windows.text) if used[0] < 0 else Windows(windows.features[used], where, windows.text)


def train(texts: list[str | None], labels: np.ndarray, share: float) -> Network:
    """A network for texts with labels 0 and 1; ``share`` is that of label 1 where scores will be used."""
    net, rng = Network(), np.random.default_rng(11)
    if len(set(labels.tolist())) < 2:
        net.p["out"][:] = 0
        net.scale = np.array([0.0, 10.0 if len(labels) and labels[0] else -10.0])
        return net
    # One in five texts is only used to scale scores, which fit the others too well.
    part = np.arange(len(texts)) % 5 == 4
    if len(set(labels[part].tolist())) < 2 or len(set(labels[~part].tolist())) < 2:
        part[:] = False
    fit = np.flatnonzero(~part)
    own = labels[fit]
    windows = windows_of(texts_of(pa.array([texts[i] for i in fit], pa.string())))
    _start_from_odds(net, windows, own)
    plain = np.append(net.p["word"][windows.features[:, 0], 0] + net.p["chars"][windows.features[:, 1:], 0].mean(axis=1), 0)
    order = np.lexsort((-plain[windows.words].max(axis=1), windows.text))
    top = order[np.searchsorted(windows.text[order], np.arange(len(fit)))]
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    step = 0
    for round_ in range(_ROUNDS):
        if round_:
            _, top = net.text_logits(windows, len(fit))
        for _ in range(max(_EPOCHS, _STEPS * _BATCH // len(fit) // _ROUNDS)):
            for batch in np.array_split(rng.permutation(len(fit)), -(-len(fit) // _BATCH)):
                g, step = net.gradients(_compact(windows.take(top[batch])), own[batch]), step + 1
                for k, v in g.items():
                    mean[k] += 0.1 * (v - mean[k])
                    square[k] += 0.01 * (v * v - square[k])
                    rate = _TABLE_RATE if k in ("word", "chars") else _RATE
                    net.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    other = np.flatnonzero(part) if part.any() else fit
    logits, _ = net.text_logits(windows_of(texts_of(pa.array([texts[i] for i in other], pa.string()))), len(other))
    net.scale = _scale(logits, labels[other], share)
    return net


def _start_from_odds(net: Network, windows: Windows, labels: np.ndarray) -> None:
    """Let embeddings start from how much more often a word or prefix stands in texts of label 1."""
    toxic, many = labels[windows.text].astype(bool), len(windows.features) + 1
    words = [np.unique(windows.text[k][:, None] * np.int64(many) + windows.words[k] + 1) % many for k in (toxic, ~toxic)]
    for name, columns in (("word", [0]), ("chars", range(1, 1 + len(PREFIXES)))):
        one, zero = (sum(np.bincount(windows.features[w[w > 0] - 1, c], minlength=_BUCKETS) for c in columns) / len(columns) for w in words)
        odds = np.log((one + 0.2) / labels.sum() / ((zero + 0.2) / (len(labels) - labels.sum())))
        net.p[name][:, 0] = np.clip(odds, -1, 4) / 2 * (one + zero) / (one + zero + 30)
    # One unit of each direction carries them to the output, so that training starts from the right sign.
    for way in ("forth", "back"):
        net.p[f"{way}_in"][[0, _WIDTH], 2 * _STATE] = 1.5
    net.p["attend"][[0, _STATE]] = net.p["out"][[0, _STATE]] = 2


def _scale(logits: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Slope and offset that turn logits into probabilities where label 1 has its usual share."""
    weight = np.where(labels == 1, MISSED_WEIGHT * share / labels.sum(), (1 - share) / (len(labels) - labels.sum()))
    slopes, offsets = np.geomspace(0.2, 5, 20), np.linspace(-12, 12, 121)
    margin = (slopes[:, None, None] * (logits[None, None] + offsets[None, :, None])) * np.where(labels == 1, -1, 1)
    i, j = divmod(int((np.logaddexp(0, margin) @ weight).argmin()), len(offsets))
    return np.array([slopes[i], slopes[i] * offsets[j]])


def train_on(docs: DataFrame, labels: DataFrame, usable: Column) -> Network:
    """A network from documents (doc_id, text) and labels (doc_id, toxic), of which only ``usable`` ids are looked at.

    One task trains it on the bounded sample; the driver holds the network
    only, never the texts.  Of several texts with one id the least counts.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    pick = lambda toxic, n: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = pick(1, SAMPLE_TOXIC).union(pick(0, SAMPLE_OTHER))
    share = counts.get(1, 0) / max(1, sum(counts.values()))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        network = train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy().astype(np.int64), share)
        return pa.table({"network": pa.array([pickle.dumps(network)], pa.binary())})

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    trained = texts.groupBy().applyInArrow(fit, "network binary").first()
    return pickle.loads(trained.network) if trained else train([], np.zeros(0, np.int64), share)


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` (doc_id, text) with a ``score`` from 0 to 1: doc_id, row_key, score.

    ``row_key`` is ``xxhash64(doc_id, text)``.  A null text is scored like an
    empty one, with 0.  Null ids and repeated rows are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            scores = shared.value.text_scores(texts).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(scores)], names=["doc_id", "row_key", "score"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    return keyed.mapInArrow(run, "doc_id long, row_key long, score double")


def without_toxic(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores less than ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            yield part.filter(pa.array(shared.value.text_scores(texts) < least))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a network that learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out())
    return score(docs, network).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
