"""Groups of near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is the set of its five-word shingles; two documents are linked
when their sets overlap by three quarters of their union or more.

Signatures are SuperMinHash: every shingle visits the lanes in a random order
of its own and offers the lane of visit j a value in [j, j + 1).  A lane
keeps the least value, so it is settled by the first visit that reaches it,
and a document is done as soon as all its lanes are.  Ranks within one
element are correlated, which makes the share of equal lanes a steadier
estimate than independent permutations do.

Equal sets form one class before anything is compared.  Classes that agree in
all lanes of a band meet in a bucket.  There, every class is first compared
with the one that has the fewest shingles of its own, the likeliest original.
Components of the links found that way are then compared across, where they
still share buckets, so large groups of near copies need few comparisons and
no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.components import connected_components
from keyledger.llm.text_arrays import Words, chunks, mix, run_hashes
from keyledger.sources.storage import materialize, run_folder

#: Words of a shingle, and the least overlap of linked sets in hundredths of their union.
SHINGLE_WORDS = 5
LEAST_PERCENT = 75

#: At the least overlap, a pair shares no band with a probability of 5 in a million.
BANDS, BAND_LANES = 32, 4
LANES = BANDS * BAND_LANES

#: Each lane leaves one bit; of 128, linked sets differ in 16 on average, in more than this once in two million pairs.
MOST_DIFFERENT_BITS = 35

#: 64-bit words of a parity sketch, which holds for each of its cells whether a set has an odd number of shingles there.
PARITY_WORDS = 8

_OPEN = np.uint64(2**64 - 1)
_PARITIES = [f"parity_{i}" for i in range(PARITY_WORDS)]
_SETS_SCHEMA = ", ".join(["set_id long", "elements array<long>", *[f"{c} long" for c in _PARITIES]])


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, ascending within it, and each text's first (one more than texts).

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    hashes, counts = words.hashes(), words.counts()
    runs = run_hashes(hashes, size)
    sets = []
    for a, n in zip(words.bounds[:-1].tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(runs[a : a + n - size + 1]))
        else:
            sets.append(run_hashes(hashes[a : a + n], n) + np.uint64(n) if n else runs[:0])
    return np.concatenate([*sets, runs[:0]]), np.append(0, np.cumsum([len(x) for x in sets], dtype=np.int64))


def super_min_hash(elements: np.ndarray, bounds: np.ndarray, lanes: int = LANES) -> np.ndarray:
    """One row of ``lanes`` values for each set ``elements[bounds[i]:bounds[i + 1]]``; all ones for an empty set."""
    sets = len(bounds) - 1
    out = np.full(sets * lanes, _OPEN)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for visit in range(lanes):
        drawn = mix(elements + np.uint64(visit * 0x9E3779B97F4A7C15 % 2**64))
        pick = visit + ((drawn >> np.uint64(32)) * np.uint64(lanes - visit) >> np.uint64(32)).astype(np.int64)
        if order is None:
            lane = pick
        else:
            row = np.arange(len(order))
            lane = order[row, pick].astype(np.int64)
            order[row, pick] = order[row, visit]
        np.minimum.at(out, owner * lanes + lane, np.uint64(visit << 32) | drawn & np.uint64(2**32 - 1))
        going = (out.reshape(sets, lanes) == _OPEN).any(axis=1)[owner]
        if not going.any():
            break
        if order is None:
            owner, elements = owner[going], elements[going]
            order = np.tile(np.arange(lanes, dtype=np.min_scalar_type(lanes)), (len(owner), 1))
            order[np.arange(len(owner)), pick[going]] = 0
        elif going.mean() < 0.7:
            owner, elements, order = owner[going], elements[going], order[going]
    return out.reshape(sets, lanes)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _set_ids(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(elements)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text"):
        elements, bounds = shingles(texts.lowered().words())
        values = mix(super_min_hash(elements, bounds))
        bits = np.packbits((values & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
        bands = run_hashes(np.append(values.ravel(), np.zeros(BAND_LANES, dtype=np.uint64)), BAND_LANES)[: values.size : BAND_LANES]
        bands = mix(bands.reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)).ravel()
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("row_key"),
                pa.array(np.diff(bounds)),
                _long(_set_ids(elements, bounds)),
                _long(bits[:, 0]),
                _long(bits[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), _long(bands)),
            ],
            names=["doc_id", "row_key", "n_shingles", "set_id", "bits_0", "bits_1", "bands"],
        )


def parities(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One parity sketch of ``PARITY_WORDS`` words for each set.

    Where two sketches differ, one set has a shingle that the other lacks, so
    the number of differing bits never exceeds that of unshared shingles.
    """
    out = np.zeros((len(bounds) - 1) * PARITY_WORDS, dtype=np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cell = mix(elements) % np.uint64(64 * PARITY_WORDS)
    np.bitwise_xor.at(out, owner * PARITY_WORDS + (cell >> np.uint64(6)).astype(np.int64), np.uint64(1) << (cell & np.uint64(63)))
    return out.reshape(-1, PARITY_WORDS)


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches, "text"):
        elements, bounds = shingles(texts.lowered().words())
        yield pa.RecordBatch.from_arrays(
            [
                _long(_set_ids(elements, bounds)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), _long(elements)),
                *[_long(word) for word in parities(elements, bounds).T],
            ],
            names=["set_id", "elements", *_PARITIES],
        )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) of set names whose full sets overlap enough."""
    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("elements").alias(f"of_{c}"))
    shared = F.size(F.array_intersect("of_u", "of_v"))
    union = F.size("of_u") + F.size("of_v") - shared
    return pairs.join(side("u"), "u").join(side("v"), "v").where(100 * shared >= LEAST_PERCENT * union).select("u", "v")


def _with_own_shingles(sets: DataFrame) -> DataFrame:
    """For each set its size, its parity sketch, and how many of its shingles no other set of ``sets`` has (own)."""
    each = sets.select("set_id", F.explode("elements").alias("element"))
    alone = each.groupBy("element").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
    own = alone.groupBy("set_id").agg(F.count("*").alias("own"))
    return sets.select("set_id", F.size("elements").cast("long").alias("size"), *_PARITIES).join(own, "set_id", "left").fillna(0, ["own"])


def _alike(a: str, b: str) -> Column:
    """Whether two sets may be linked: by their sketches, and by what they can share at most.

    Shingles that no other set has are never shared.  In a group of copies
    with edits of their own this bound comes close to the true overlap.  The
    parity sketches bound the unshared shingles from below, closely for sets
    of up to some hundred, so that copies edited in different places part.
    """
    apart = lambda c: F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
    most = F.least(F.col(f"{a}.size") - F.col(f"{a}.own"), F.col(f"{b}.size") - F.col(f"{b}.own"))
    enough = 100 * most >= LEAST_PERCENT * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)
    unshared = sum((apart(c) for c in _PARITIES[1:]), apart(_PARITIES[0]))
    few = (100 + LEAST_PERCENT) * unshared <= (100 - LEAST_PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return enough & few & (apart("bits_0") + apart("bits_1") <= MOST_DIFFERENT_BITS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's group of near duplicates: doc_id, row_key, n_shingles, component_id, is_first.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``row_key`` is ``xxhash64(doc_id, text)``.  ``component_id`` is the least
    ``doc_id`` of the group, and ``is_first`` marks the rows of one document
    in it, the one with that ``doc_id`` (of several, the least ``row_key``).
    A document without words, or a null text, is a group of its own.  Null
    ``doc_id``s come last, so ``component_id`` is null only where all are.
    Repeated rows are alike in all columns.  Writes intermediate tables under
    the session's shared folder.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-dedup")
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    schema = "doc_id long, row_key long, n_shingles long, set_id long, bits_0 long, bits_1 long, bands array<long>"
    signed = materialize(keyed.mapInArrow(_signed, schema), f"{folder}/signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(
        F.min("row_key").alias("row_key"), *[F.any_value(c).alias(c) for c in ("bits_0", "bits_1", "bands")]
    )
    entries = classes.select(F.explode("bands").alias("bucket"), "set_id", "bits_0", "bits_1")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    met = materialize(entries.join(shared, "bucket", "left_semi"), f"{folder}/buckets")

    meeting = met.select("set_id").distinct()
    texts = keyed.join(classes.select("set_id", "row_key").join(meeting, "set_id", "left_semi"), "row_key", "left_semi")
    sets = materialize(texts.select("text").mapInArrow(_with_sets, _SETS_SCHEMA).dropDuplicates(["set_id"]), f"{folder}/sets")
    sized = _with_own_shingles(sets)
    one = F.struct("own", "set_id", "size", "bits_0", "bits_1", *_PARITIES).alias("one")
    members = materialize(met.join(sized, "set_id").select("bucket", one), f"{folder}/members")

    pair = lambda a, b: [F.col(f"{a}.set_id").alias("u"), F.col(f"{b}.set_id").alias("v")]
    plainest = members.groupBy("bucket").agg(F.min("one").alias("least"))
    first = members.join(plainest, "bucket").where((F.col("one.set_id") != F.col("least.set_id")) & _alike("one", "least"))
    links = _linked(first.select(*pair("one", "least")).distinct(), sets).checkpoint()
    group = connected_components(links).checkpoint()

    of_group = members.join(group, F.col("one.set_id") == F.col("node"), "left")
    grouped = of_group.select("bucket", "one", F.coalesce("component", "one.set_id").alias("component"))
    several = grouped.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("bucket")
    open_ = grouped.join(several, "bucket", "left_semi")
    left = open_.select("bucket", F.col("one").alias("left"), F.col("component").alias("of_left"))
    right = open_.select("bucket", F.col("one").alias("right"), F.col("component").alias("of_right"))
    across = left.join(right, "bucket").where((F.col("of_left") < F.col("of_right")) & _alike("left", "right"))
    group = connected_components(links.union(_linked(across.select(*pair("left", "right")).distinct(), sets)))

    member = filled.select("doc_id", "row_key", "set_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    labelled = member.join(group.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), rank.alias("rank")
    )
    per_set = labelled.groupBy("set_id", "component").agg(F.min("rank").alias("rank"))
    first_of = per_set.groupBy("component").agg(F.min("rank").alias("first"))
    of_set = per_set.join(first_of, "component").select("set_id", "first")
    return signed.join(of_set, (signed.set_id == of_set.set_id) & (signed.n_shingles > 0), "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.row_key") == F.col("row_key"), F.lit(True)).alias("is_first"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
