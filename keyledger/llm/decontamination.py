"""Find benchmark items in documents, also edited ones.

Windows are laid over a document from every word on, and over an item too.
They are compared by the CGK random-walk embedding: a walk writes down, at
each step, the current character and stays on it or moves on, as a random
function of step and character says.  After an edit two walks soon fall into
step again, so few edits leave few differing places.  Windows that agree in all
sampled places of one of several samples are candidates.  The places lie in a
walk's first steps, so one walk from a word serves items of all sizes, and an
item has as many chances to be found as it has words.  Where the item would
then stand, it is compared exactly, by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import NOT_ALPHANUMERIC, Words, chunks, texts_of

#: An item is found when this share of its characters or fewer are edited.
MOST_EDITS = 0.15

#: Samples of a walk.
SAMPLES = 8

#: Steps of walks from which places are sampled; an item takes the longest that three fifths of its size allow.
WALKS = (40, 24, 16, 10, 6, 4, 2, 1)

#: Items of fewer words are only found as exact copies that are whole words: others would be chance.
LEAST_EDITED_WORDS = 3

#: Bytes of items that are looked for in one pass over the documents; they go to every task.
PASS_BYTES = 1 << 20

#: Characters of the runs by which regions are ruled out: an edit changes as many runs at most.
GRAM = 5

#: Windows that are embedded together.
_BLOCK = 1 << 14


@dataclass(frozen=True)
class _Items:
    """Benchmark items: lowered bytes, and for each sample the sorted keys of their windows with item and offset."""

    ids: list[int]
    texts: list[np.ndarray]
    n_words: np.ndarray
    moves: np.ndarray
    weights: np.ndarray
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    seen: np.ndarray


def _plain(data: np.ndarray) -> np.ndarray:
    """White space as spaces."""
    return np.where((data < 33) & (data > 8), np.uint8(32), data)


def sample_keys(data: np.ndarray, start: np.ndarray, moves: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each sample (row of ``weights``) the keys of the sampled places of the CGK walks from ``start`` on.

    A key is a weighted sum of characters; sums stay below 2**53, so they are exact.  ``data`` ends with a zero.
    """
    walk, at = np.empty((len(moves), len(start))), start.astype(np.int64)
    for step, move in enumerate(moves):
        walk[step] = char = data[at]
        at = np.minimum(at + move[char], len(data) - 1)
    return (weights @ walk).astype(np.int64)


def _items(rows: list) -> _Items:
    random = np.random.default_rng(31)
    texts = texts_of(pa.array([r.text.strip(" \t\n\r\f\v") for r in rows], pa.string())).lowered()
    words, sizes = texts.words(NOT_ALPHANUMERIC), np.diff(texts.offsets)
    data, owner = np.append(_plain(texts.data), np.uint8(0)), words.text_index()
    offset = words.start - texts.offsets[owner]
    walks = np.array(WALKS)
    own = walks[np.argmax(walks <= np.maximum(0.6 * sizes, 1)[:, None], axis=1)]
    used = [n for n in WALKS if (own == n).any()]
    moves = random.integers(0, 2, (max(used, default=1), 256))
    weights = np.zeros((SAMPLES * len(used), len(moves)))
    for row, n in zip(weights, np.repeat(used, SAMPLES)):
        places = random.choice(n, min(16, n // 2 + 1), replace=False)
        row[places] = random.integers(1 << 39, 1 << 40, len(places))
    windows, seen = [], np.zeros(1 << 22, dtype=bool)
    for row, n in zip(weights, np.repeat(used, SAMPLES)):
        at = np.flatnonzero((own[owner] == n) & (sizes[owner] - offset >= n))
        keys = sample_keys(data, words.start[at], moves, row[None])[0]
        order = np.argsort(keys, kind="stable")
        windows.append((keys[order], owner[at][order], offset[at][order]))
        seen[keys & len(seen) - 1] = True
    held = [data[a:b] for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    return _Items([r.item_id for r in rows], held, words.counts(), moves, weights, windows, seen)


def edit_distances(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row of ``regions`` the least edit distance between ``item`` and any part of it."""
    steps = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(regions), len(steps)), dtype=np.int32)
    for i, char in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != char), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1)


def _grams(data: np.ndarray) -> np.ndarray:
    """16-bit hashes of all runs of :data:`GRAM` characters in each row."""
    x, n = data.astype(np.uint32), data.shape[-1] - GRAM + 1
    out = np.zeros((*data.shape[:-1], max(n, 0)), dtype=np.uint32)
    for k in range(GRAM if n > 0 else 0):
        out = out * np.uint32(0x9E3779B1) + x[..., k : k + n]
    return out * np.uint32(0x85EBCA6B) >> np.uint32(16)


def may_hold(item: np.ndarray, regions: np.ndarray, most: int) -> np.ndarray:
    """False for rows of ``regions`` that lack more of the item's runs of characters than ``most`` edits can change."""
    own, times = np.unique(_grams(item), return_counts=True)
    nth = np.full(1 << 16, len(own))
    nth[own] = np.arange(len(own))
    held = np.zeros((len(regions), len(own) + 1), dtype=bool)
    held[np.arange(len(regions))[:, None], nth[_grams(regions)]] = True
    return held[:, :-1] @ times >= len(item) - GRAM + 1 - GRAM * most


def _candidates(words: Words, data: np.ndarray, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, start): where items would begin whose windows agree with those of a chunk of texts in a sample."""
    owner, out = words.text_index(), [np.empty((3, 0), dtype=np.int64)]
    for a in range(0, len(words) if items.windows else 0, _BLOCK):
        start, text = words.start[a : a + _BLOCK], owner[a : a + _BLOCK]
        keys = sample_keys(data, start, items.moves, items.weights)
        maybe = items.seen[keys & len(items.seen) - 1]
        for key, hit, (held, item, offset) in zip(keys, maybe, items.windows):
            at = np.flatnonzero(hit)
            low, high = np.searchsorted(held, key[at], "left"), np.searchsorted(held, key[at], "right")
            times = high - low
            entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at, times)
            out.append(np.stack([text[at], item[entry], start[at] - offset[entry]]))
    return tuple(np.unique(np.concatenate(out, axis=1), axis=1))


def _found(words: Words, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, edits) of items that texts of a chunk hold; one entry for each text and item."""
    offsets, data = words.texts.offsets, np.append(_plain(words.texts.data), np.uint8(0))
    text, item, start = _candidates(words, data, items)
    best: dict[tuple[int, int], int] = {}
    for j in np.unique(item).tolist():
        own = items.texts[j]
        t, s = text[item == j], start[item == j]
        size, most = len(own), int(MOST_EDITS * len(own))
        same = (s >= offsets[t]) & (s + size <= offsets[t + 1])
        for a in range(0, len(s), 4096):
            at = a + np.flatnonzero(same[a : a + 4096])
            same[at] = (data[s[at][:, None] + np.arange(size)] == own).all(axis=1)
        if items.n_words[j] < LEAST_EDITED_WORDS:
            before, after = (s == offsets[t]) | NOT_ALPHANUMERIC[data[s - 1]], (s + size == offsets[t + 1]) | NOT_ALPHANUMERIC[data[np.minimum(s + size, len(data) - 1)]]
            best |= {(x, j): 0 for x in t[same & before & after].tolist()}
            continue
        best |= {(x, j): 0 for x in t[same].tolist()}
        # Windows of one copy disagree by a few characters on where it begins: a region covers all that fall into one step.
        step = max(1, most)
        t, s = np.unique(np.stack([t, s // step * step])[:, ~np.isin(t, t[same])], axis=1)
        columns = np.arange(-most, step + size + most)
        block = max(1, (1 << 17) // len(columns))
        for a in range(0, len(s) if most else 0, block):
            x, at = t[a : a + block], s[a : a + block, None] + columns
            inside = (at >= offsets[x][:, None]) & (at < offsets[x + 1][:, None])
            regions = np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.uint8(0))
            likely = may_hold(own, regions, most)
            x, edits = x[likely], edit_distances(own, regions[likely])
            for k, e in zip(x[edits <= most].tolist(), edits[edits <= most].tolist()):
                best[k, j] = min(e, best.get((k, j), e))
    keys = sorted(best)
    return np.array([k[0] for k in keys], np.int64), np.array([k[1] for k in keys], np.int64), np.array([best[k] for k in keys], np.int64)


def _passes(docs: DataFrame, benchmark: DataFrame) -> list:
    """The items to look for, as broadcasts of a bounded size."""
    share, held, size, out = docs.sparkSession.sparkContext.broadcast, [], 0, []
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if held and size + len(row.text) > PASS_BYTES:
            out.append(share(_items(held)))
            held, size = [], 0
        held.append(row)
        size += len(row.text)
    return [*out, share(_items(held))]


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` contains no item (see :func:`find_items`).

    Rows without text stay, and so do repeated rows without items.
    """
    for shared in _passes(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part, texts in chunks(batches, "text", 4 << 20):
                clean = np.ones(len(texts), dtype=bool)
                clean[_found(texts.lowered().words(NOT_ALPHANUMERIC), shared.value)[0]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) that documents contain: doc_id, row_key, item_id, edits.

    A-Z count as small letters and all white space as spaces.  ``edits`` is
    the least edit distance between the item and a part of the document.
    ``row_key`` is ``xxhash64(doc_id, text)``.  Null texts contain nothing, and
    null items and those without letters or digits are in no text.  Items of one or two words are found
    as exact copies between other words, longer ones with up to 15 % of their
    characters edited.  Repeated rows are found as often as they come.  Benchmarks are small next
    to a corpus; a large one is looked for in several passes.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    schema = "doc_id long, row_key long, item_id long, edits long"
    found = None
    for shared in _passes(docs, benchmark):

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part, texts in chunks(batches, "text", 4 << 20):
                text, item, edits = _found(texts.lowered().words(NOT_ALPHANUMERIC), shared.value)
                ids = pa.array([shared.value.ids[j] for j in item], pa.int64())
                columns = [part.column("doc_id").take(pa.array(text)), part.column("row_key").take(pa.array(text)), ids, pa.array(edits)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_key", "item_id", "edits"])

        here = keyed.mapInArrow(run, schema)
        found = here if found is None else found.union(here)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the number of edits."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return find_items(read("documents"), read("benchmark")).drop("row_key")
