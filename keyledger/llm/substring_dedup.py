"""Remove every long word passage that occurs more than once, with super-k-mer partitioning.

A window is a run of consecutive words.  Its minimiser is the least hash of
the short word runs in it.  Consecutive windows mostly share one, so they
travel together as one packed string of words to the bucket of their
minimiser.  Equal windows have equal minimisers and so meet in one bucket,
where sorting brings them side by side.  Only the spans of repeated windows
travel back to their documents.

A string that a task meets several times is sent once: that its windows
repeat is known by then, and a passage that stands in a third of all
documents reaches its bucket only as often as there are tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import Texts, Words, chunks, run_hashes

#: Words of a window, and of the runs whose hashes choose its minimiser.
WINDOW_WORDS = 35
MINIMISER_WORDS = 4

#: Packed bytes that a task holds before it sends them on.
_HELD_BYTES = 48 << 20

_SENT = "bucket int, row_key array<long>, first array<int>, windows array<int>, packed binary"
_SPANS = "row_key long, first int, last int"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[: len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def single_spaced(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a chunk with one space after each word and nothing else between words: (bytes, starts, ends)."""
    size = words.end - words.start + 1
    end = np.cumsum(size)
    start = end - size
    out = np.full(int(end[-1]) if len(end) else 0, 32, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[end - 1] = False
    held = np.zeros(len(words.texts.data) + 1, dtype=np.int8)
    held[words.start] += 1
    held[words.end] -= 1
    out[inside] = words.texts.data[np.cumsum(held[:-1], dtype=np.int8).view(bool)]
    return out, start, end - 1


def super_kmers(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of windows that share a minimiser: (first word, windows in the run, minimiser)."""
    least = _sliding_min(run_hashes(words.hashes(), MINIMISER_WORDS), size - MINIMISER_WORDS + 1) if len(words) >= size else np.empty(0, np.uint64)
    owner = words.text_index()
    at = np.flatnonzero(owner[: len(least)] == owner[size - 1 : size - 1 + len(least)])
    least = least[at]
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (least[1:] != least[:-1])))[: len(at)]
    return at[new], np.diff(np.append(new, len(at))), least[new]


def _packed(size: int, buckets: int):
    """Documents to packed super-k-mers, many to a row; an entry without windows in ``packed`` is known to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, int, int, bytes]]] = defaultdict(list)
        total = 0
        squeeze = zstandard.ZstdCompressor(level=1)

        def rows() -> pa.RecordBatch:
            entries = [list(zip(*x)) for x in held.values()]
            columns = [[*held], *[[e[k] for e in entries] for k in range(3)], [squeeze.compress(b"\n".join(e[3])) for e in entries]]
            held.clear()
            types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "row_key", "first", "windows", "packed"])

        for part, texts in chunks(batches, "text", 4 << 20):
            words = texts.words()
            first, count, least = super_kmers(words, size)
            text, start, end = single_spaced(words)
            text, owner = text.tobytes(), words.text_index()[first]
            keys = np.asarray(part.column("row_key"))[owner]
            at = first - words.bounds[owner]
            seen: dict[bytes, int] = {}
            strings = [text[a:b] for a, b in zip(start[first].tolist(), end[first + count + size - 2].tolist())]
            for s in strings:
                seen[s] = seen.get(s, 0) + 1
            for s, key, a, n, m in zip(strings, keys.tolist(), at.tolist(), count.tolist(), (least % np.uint64(buckets)).tolist()):
                times = seen[s]
                if times == 1:
                    held[m].append((key, a, n, s))
                    total += len(s)
                    continue
                held[key % buckets].append((key, a, n, b""))
                if times > 1:  # once for all: its windows must be found from elsewhere
                    seen[s] = -1
                    held[m].append((0, -1, n, s))
                    total += len(s)
            if total > _HELD_BYTES:
                yield rows()
                total = 0
        if held:
            yield rows()

    return run


def _repeated(size: int):
    """Packed super-k-mers, sorted by bucket, to the spans of words that repeated windows cover."""

    def spans(rows: list[dict]) -> pa.RecordBatch:
        expand = zstandard.ZstdDecompressor()
        join = lambda name, kind: np.concatenate([np.array(r[name], dtype=kind) for r in rows])
        key, first, count = join("row_key", np.int64), join("first", np.int64), join("windows", np.int64)
        data = np.frombuffer(b"\n".join(expand.decompress(r["packed"]) for r in rows), dtype=np.uint8)
        bounds = np.append(-1, np.append(np.flatnonzero(data == 10), len(data)))
        sent = np.diff(bounds) > 1
        known = [(key[~sent], first[~sent], first[~sent] + count[~sent] + size - 1)]
        key, first, count = key[sent], first[sent], count[sent]
        if len(key):
            hashes = Texts(data, np.array([0, len(data)])).words().hashes()
            words = count + size - 1
            entry = np.repeat(np.arange(len(count)), count)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            windows = run_hashes(hashes, size)[np.repeat(np.cumsum(words) - words, count) + nth]
            order = np.argsort(windows)
            same = windows[order[1:]] == windows[order[:-1]]
            twice = np.zeros(len(windows), dtype=bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            at = np.flatnonzero(twice & (first[entry] >= 0))
            new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(entry[at]) != 0)))[: len(at)]
            last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
            new = at[new]
            known.append((key[entry[new]], first[entry[new]] + nth[new], first[entry[last]] + nth[last] + size))
        columns = [np.concatenate(x) for x in zip(*known)]
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), *[pa.array(c.astype(np.int32)) for c in columns[1:]]], names=["row_key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                if row["bucket"].as_py() != bucket and rows:
                    yield spans(rows)
                    rows = []
                bucket = row["bucket"].as_py()
                rows.append({n: row[n].values.to_numpy() for n in ("row_key", "first", "windows")} | {"packed": row["packed"].as_py()})
        if rows:
            yield spans(rows)

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text"):
        words = texts.words()
        spans = part.column("spans")
        owner = np.repeat(np.arange(len(texts)), np.nan_to_num(np.asarray(spans.value_lengths().fill_null(0))).astype(np.int64))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        flat = spans.flatten()
        np.add.at(change, words.bounds[owner] + np.asarray(flat.field("first")), 1)
        np.add.at(change, words.bounds[owner] + np.asarray(flat.field("last")), -1)
        kept = np.cumsum(change[:-1]) == 0
        counts = np.append(0, np.cumsum(kept))[words.bounds]
        left = Words(texts, words.start[kept], words.end[kept], counts)
        text, start, _ = single_spaced(left)
        text, at = text.tobytes(), np.append(start, len(text))[counts].tolist()
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(words.counts()),
                pa.array(words.counts() - np.diff(counts)),
                pa.array([text[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:])], pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without the words of any window of ``size`` words that occurs elsewhere too.

    Returns doc_id, n_words, n_removed and text, the words left with one
    space between them.  All copies of a passage go.  Windows are compared as
    they stand in the input; one may repeat within its own document, and
    overlap its copy.  Documents with fewer words than a window, and null
    texts (taken as empty), lose nothing.  Repeated rows are copies of each
    other; null ids are kept; other columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    sent = keyed.select("row_key", "text").mapInArrow(_packed(size, 4 * partitions), _SENT)
    spans = sent.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_repeated(size), _SPANS)
    of_row = spans.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = keyed.join(of_row, "row_key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without_spans, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words in repeated passages and a digest of the others."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
