"""Pack tokenised documents into fixed-length training sequences with minimum bin slack.

A document longer than a sequence is cut into full sequences and one rest.
Rests are then combined: for each new sequence the longest waiting rest goes
in first, and a subset-sum dynamic programme over the lengths that wait finds
the multiset that fills the remaining room best.  The programme keeps the
reachable sums as the bits of one integer, one integer per step, and walks
back through the steps for the counts.

Every task packs the documents it reads, so no row is shuffled and no state
is shared; only the last sequences of a task may have room left.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import chunks

#: Tokens of a sequence.
SEQUENCE_TOKENS = 1024

#: Rests that wait in a task before sequences are filled from them.
WAITING_RESTS = 4096

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def fill(counts: dict[int, int], room: int) -> list[int]:
    """The multiset of lengths in ``counts`` whose sum comes closest to ``room`` from below."""
    reach, mask = 1, (1 << (room + 1)) - 1
    steps: list[tuple[int, int]] = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    left = reach.bit_length() - 1
    chosen = []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def fill_sequences(lengths: list[int], room: int, everything: bool) -> tuple[list[list[int]], list[int]]:
    """Combine pieces into sequences of at most ``room`` tokens: (piece numbers of each sequence, pieces left).

    Without ``everything``, only sequences without slack are made and the
    other pieces wait for more.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    counts = {n: len(x) for n, x in waiting.items()}
    made, kept = [], []

    def take(n: int) -> int:
        counts[n] -= 1
        if not counts[n]:
            del counts[n]
        return waiting[n].pop()

    while counts:
        longest = max(counts)
        first = take(longest)
        rest = fill(counts, room - longest)
        if not everything and longest + sum(rest) < room:
            kept.append(first)
            continue
        made.append([first, *map(take, rest)])
    return made, kept


def byte_level_encoding(tokenizer_json: str):
    """The encoder of a byte-level BPE tokenizer file, given as its JSON text.

    The merges run in tiktoken, several times faster than in the library that
    the file is made for; the ids are the same.
    """
    import tiktoken

    said = json.loads(tokenizer_json)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted({*range(256)} - {*visible})
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in said.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in said["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class _Encoder:
    """Token ids of texts by a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        self.fast, self.file = byte_level_encoding(tokenizer_json), tokenizer_json

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            # A run of some hundred thousand spaces is more than tiktoken can split.
            return self.whole().encode(text, add_special_tokens=False).ids

    @lru_cache(maxsize=1)
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.file)


class _Packer:
    """Pieces of one task on their way into sequences."""

    def __init__(self, task: int, room: int) -> None:
        self.room, self.next = room, task << 33
        self.rests: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        n = len(ids)
        for start in range(0, n - n % self.room, self.room):
            self._place([(doc_id, start, ids[start : start + self.room].tobytes(), n)])
        if n % self.room:
            self.rests.append((doc_id, n - n % self.room, ids[n - n % self.room :].tobytes(), n))

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, n, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def pack(self, everything: bool) -> None:
        made, kept = fill_sequences([len(x[2]) // 4 for x in self.rests], self.room, everything or len(self.rests) > 2 * WAITING_RESTS)
        for pieces in made:
            self._place([self.rests[i] for i in pieces])
        self.rests = [self.rests[i] for i in kept]

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ARROW = pa.schema([(n, pa.binary() if n == "token_ids" else pa.int64()) for n in (x.split()[0] for x in SCHEMA.split(", "))])


def pack(docs: DataFrame, tokenizer_json: str, room: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``room`` tokens.

    Each row of the result is a piece of a document: ``start`` tokens of the
    document come before it, ``token_ids`` holds its ids as little-endian
    unsigned 32-bit numbers, and it lies at ``offset`` of ``sequence_id``.
    ``end_id`` closes every document.  A null text counts as empty (its
    document is the closing token alone), a null ``doc_id`` is kept, and
    repeated rows are packed as often as they come.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(shared.value), _Packer(TaskContext.get().partitionId(), room)
        for part, _ in chunks(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                packer.add(doc_id, np.array([*encoder.ids(text or ""), end_id], dtype="<u4"))
            if len(packer.rests) > WAITING_RESTS:
                packer.pack(everything=False)
            if packer.rows:
                yield packer.batch(_ARROW)
        packer.pack(everything=True)
        yield packer.batch(_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """One encoder per Python worker."""
    return _Encoder(tokenizer_json)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_digest(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum (CRC-32 of the id bytes) in place of their token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 1024 tokens, one row per piece with the checksum of its ids."""
    return with_digest(pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer()))
