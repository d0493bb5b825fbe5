"""Ranked search for words, over an index of documents in strata of equal length.

A document's length enters its scores only through a small whole number, its
normaliser.  The index keeps documents of one normaliser together, as strata.
A stratum lists, for each term and each number of its occurrences in a
document, the documents that have it so often.  All documents of such a list get the same
score from the term, so it is computed once.

The most frequent occurrence of each term bounds what a stratum's documents can
score.  A search visits the strata with the highest bounds first and passes
over those that cannot reach a query's best results any more.

Strata are written by the tasks that read the documents, so a normaliser that
many documents share has many strata, and no task has to hold all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import NOT_ALPHANUMERIC, chunks
from keyledger.sources.storage import materialize, run_folder

#: Share of the length in a document's normaliser, in percent.
LENGTH_WEIGHT = 90

#: Terms of the queries that are searched for together, and are sent to every task.
QUERY_TERMS = 1 << 18

#: Bytes of text whose documents share strata.
SEGMENT_BYTES = 8 << 20

#: Strata that a task puts in the order of their bounds; their bounds for all queries are held together.
STRATA_ORDERED = 256

#: Scores that are added up at once.
_ADDED = 1 << 18

_LISTS = ["docs", "terms", "first", "tf", "size", "places"]


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs (eight if any is negative), then that width."""
    kind = np.dtype(np.int64) if x.min(initial=0) < 0 else np.min_scalar_type(x.max(initial=0))
    return x.astype(kind).tobytes() + bytes([kind.itemsize])


def _unpacked(data: pa.Buffer) -> np.ndarray:
    numbers = memoryview(data)
    width = numbers[-1]
    return np.frombuffer(numbers[:-1], dtype=np.int64 if width == 8 else f"u{width}")


@dataclass(frozen=True)
class Index:
    """Strata, and the numbers of documents with a term and of all their terms.

    A row of ``strata`` has its documents' normaliser ``m`` and their ids
    ``docs``.  Term ``terms[t]`` (hashes, ascending) has the lists ``first[t]``
    to ``first[t + 1]``.  List ``l`` holds the ``size[l]`` documents with
    ``tf[l]`` occurrences, as places in ``docs``; ``places`` has all lists end
    to end.  All but ``m`` are packed numbers, which tasks read as arrays.
    """

    strata: DataFrame
    documents: int
    terms: int


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def build_index(docs: DataFrame) -> Index:
    """Index the whole texts of ``docs`` (doc_id, text), written as a table under the session's shared folder.

    A term is a run of ASCII letters, ASCII digits and characters beyond ASCII;
    A-Z count as a-z.  Documents without terms, which include null texts, and
    those without an id are not part of the index.  Rows that share an id are
    documents of their own.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for _, texts in chunks(batches, "text"):
            counts = texts.lowered().words(NOT_ALPHANUMERIC).counts()
            documents, terms = documents + np.count_nonzero(counts), terms + int(counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array([documents]), pa.array([terms])], names=["documents", "terms"])

    total = rows.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, all_terms = total[0] or 0, total[1] or 0

    def strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text", SEGMENT_BYTES):
            words = texts.lowered().words(NOT_ALPHANUMERIC)
            if not len(words):
                continue
            lengths = words.counts()
            m = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * documents // all_terms
            by_m = np.lexsort((np.arange(len(m)), m))
            by_m = by_m[lengths[by_m] > 0]
            place = np.zeros(len(m), dtype=np.int64)
            place[by_m] = np.arange(len(by_m))
            ids, m = part.column("doc_id").to_numpy()[by_m], m[by_m]
            # Documents are numbered by normaliser from here on; a posting is a document, a term and its occurrences.
            terms, term = np.unique(words.hashes().view(np.int64), return_inverse=True)
            pairs, tf = np.unique(place[words.text_index()] * len(terms) + term, return_counts=True)
            doc, term = np.divmod(pairs, len(terms))
            starts = np.append(_runs(m), len(m))
            stratum = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[doc]
            order = np.lexsort((tf, stratum * len(terms) + term))
            doc, term, tf, stratum = doc[order], term[order], tf[order], stratum[order]
            lists, firsts = _runs(stratum, term, tf), _runs(stratum, term)
            of_lists = np.append(np.searchsorted(lists, firsts), len(lists))
            size = np.diff(np.append(lists, len(doc)))
            postings = np.searchsorted(stratum, np.arange(len(starts)))
            for a, b, p, q in zip(starts[:-1], starts[1:], postings[:-1], postings[1:]):
                l0, l1, t0, t1 = *np.searchsorted(lists, (p, q)), *np.searchsorted(firsts, (p, q))
                columns = [ids[a:b], terms[term[firsts[t0:t1]]], of_lists[t0 : t1 + 1] - l0, tf[lists[l0:l1]], size[l0:l1], doc[p:q] - a]
                cells = [pa.array([_packed(c)], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([int(m[a])]), *cells], names=["m", *_LISTS])

    schema = ", ".join(["m long", *(f"{name} binary" for name in _LISTS)])
    return Index(materialize(rows.mapInArrow(strata, schema), f"{run_folder(docs.sparkSession, 'lexical-index')}/strata"), documents, all_terms)


@dataclass(frozen=True)
class Queries:
    """Queries as ranges ``bounds`` of ``term``, places in ``terms`` (hashes, ascending) with their ``weights``."""

    bounds: np.ndarray
    term: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class _Best:
    """The best results of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(queries, dtype=np.int64)
        self.query = self.score = self.doc = np.empty(0, dtype=np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        first = _runs(query) if len(query) else np.empty(0, dtype=np.int64)
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        kept = rank < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


def _impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term's weight is multiplied with in a document with ``tf`` occurrences and normaliser ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class _Stratum:
    """A stratum's lists of the queries' terms: ``lists[t]`` to ``ends[t]`` for term ``t``, and the queries' bounds."""

    row: dict[str, np.ndarray]
    lists: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, row: dict[str, np.ndarray], queries: Queries) -> _Stratum:
        at = np.minimum(np.searchsorted(row["terms"], queries.terms), len(row["terms"]) - 1)
        held = row["terms"][at] == queries.terms
        lists, ends = row["first"][at] * held, row["first"][at + 1] * held
        most = queries.weights * _impact(row["tf"][ends - 1], row["m"]) * held
        sums = np.append(0, np.cumsum(most[queries.term]))
        return cls(row, lists, ends, sums[queries.bounds[1:]] - sums[queries.bounds[:-1]])

    def search(self, queries: Queries, best: _Best) -> None:
        """Add the scores of all documents, for the queries whose bounds reach their best results."""
        going = np.flatnonzero(self.bounds >= best.least)
        if not len(going):
            return
        row, docs = self.row, self.row["docs"]
        impact = _impact(row["tf"], row["m"])
        starts = np.append(0, np.cumsum(row["size"]))
        sizes = starts[self.ends] - starts[self.lists]
        work = np.append(0, np.cumsum(sizes[queries.term]))
        work = np.cumsum(work[queries.bounds[going + 1]] - work[queries.bounds[going]] + len(docs))
        impact = np.repeat(impact, row["size"])
        a = 0
        while a < len(going):
            b = max(a + 1, int(np.searchsorted(work, (work[a - 1] if a else 0) + _ADDED, side="right")))
            some = going[a:b]
            count = queries.bounds[some + 1] - queries.bounds[some]
            term = queries.term[_ranges(queries.bounds[some], count)]
            places = _ranges(starts[self.lists[term]], sizes[term])
            query = np.repeat(np.repeat(np.arange(len(some)), count), sizes[term])
            added = np.repeat(queries.weights[term], sizes[term]) * impact[places]
            # Sums of whole numbers below 2**53 are exact in floats.
            scores = np.bincount(query * len(docs) + row["places"][places], added, len(some) * len(docs)).reshape(len(some), -1)
            q, d = np.nonzero(scores >= best.least[some][:, None])
            best.add(some[q], scores[q, d].astype(np.int64), docs[d])
            a = b


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[0], start[0] + 1, ...`` with ``count[0]`` numbers, then those from ``start[1]`` and so on."""
    return np.arange(int(count.sum())) + np.repeat(start - np.cumsum(count) + count, count)


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """A batch's strata, their lists as arrays."""
    for m, *lists in zip(*batch.columns):
        found = {name: _unpacked(x.as_buffer()) for name, x in zip(batch.schema.names[1:], lists)}
        # Places are the bulk and stay as small as they are.
        yield {"m": m.as_py()} | {name: x if name == "places" else x.astype(np.int64) for name, x in found.items()}


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Item ids with their distinct terms, in blocks of about :data:`QUERY_TERMS` terms."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            words = texts.lowered().words(NOT_ALPHANUMERIC)
            hashes = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hashes().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("item_id"), hashes], names=["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(terms, "item_id long, terms array<long>")
    grouped = found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    block, size = [], 0
    for row in grouped.toLocalIterator():
        if row.terms:
            if block and size + len(row.terms) > QUERY_TERMS:
                yield block
                block, size = [], 0
            block.append((row.item_id, np.array(row.terms, dtype=np.int64)))
            size += len(row.terms)
    if block:
        yield block


def _weighted(index: Index, block: list[tuple[int | None, np.ndarray]]) -> Queries:
    """The block's queries, with weights from the numbers of documents that hold each term."""
    terms, term = np.unique(np.concatenate([t for _, t in block]), return_inverse=True)
    shared = index.strata.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        held = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for row in _rows(batch):
                at = np.minimum(np.searchsorted(row["terms"], wanted), len(row["terms"]) - 1)
                starts = np.append(0, np.cumsum(row["size"]))
                held += (starts[row["first"][at + 1]] - starts[row["first"][at]]) * (row["terms"][at] == wanted)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    lists = index.strata.select("m", "terms", "first", "size")
    found = lists.mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(terms), dtype=np.int64)
    df[found.column("term").to_numpy()] = found.column("df").to_numpy()
    weights = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for n in df.tolist()]
    return Queries(np.append(0, np.cumsum([len(t) for _, t in block])), term, terms, np.array(weights, dtype=np.int64))


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term counts once, however often an item holds it.  Rows that share an
    ``item_id``, null included, are one item with the terms of all.  Equal
    scores are ranked by ``doc_id``; documents without any of an item's terms
    are no results, and an item without terms has none.  Items are searched for
    in blocks of bounded size, each with one reading of the index.
    """
    spark = items.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(items):
        shared = spark.sparkContext.broadcast(_weighted(index, block))
        ids = pa.array([item for item, _ in block], pa.int64())

        def run(batches: Iterator[pa.RecordBatch], shared=shared, ids=ids) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            best = _Best(len(queries), k)
            for batch in batches:
                for a in range(0, batch.num_rows, STRATA_ORDERED):
                    strata = [_Stratum.of(row, queries) for row in _rows(batch.slice(a, STRATA_ORDERED))]
                    for stratum in sorted(strata, key=lambda s: -s.bounds.max()):
                        stratum.search(queries, best)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])

        found = found.union(index.strata.mapInArrow(run, "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that fit each ``benchmark`` item best."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
