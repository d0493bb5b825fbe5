"""Delete later copies of repeated runs of lines, with a suffix array built by prefix doubling.

A suffix is a document from one of its lines on.  Suffixes are ordered by
the hashes of their lines: in round k by their first 2**k lines, and the next
round orders suffixes with equal rank by the rank of what follows 2**k lines
further on.  The rank of a suffix is its first line's hash and its place
among the suffixes that start with this line.  Suffixes that still share a
rank are an interval of the suffix array whose longest common prefix has at
least 2**k lines, which is a repeated run; a suffix alone with its rank
repeats nothing longer and drops out, so rounds shrink fast.

In every interval the first occurrence in the corpus stays, and the run is
deleted from all others.  A longer run is covered by two of 2**k lines, so
together these deletions are the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.sources.storage import materialize, run_folder

#: Repeated blocks of 1, 2, 4, ... lines with fewer characters than this are left alone: chance makes short lines equal.
LEAST_CHARS = 20


def _later_copies(lines: DataFrame, folder: str) -> DataFrame:
    """Blocks of 2**k lines that also stand earlier: row_key, line, n_lines.

    ``lines`` has row_key, doc_id, line (its number), hash and size.
    """
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "line")
    start = lines.select("row_key", "line", at.alias("at"), "size", "hash", *[F.lit(0).cast("long").alias(c) for c in ("place", "next_hash", "next_place")])
    length, found = 1, None
    while True:
        groups = start.groupBy("hash", "place", "next_hash", "next_place").agg(F.count("*").alias("n"), F.min("at").alias("first"))
        before = Window.partitionBy("hash", "place").orderBy("next_hash", "next_place").rowsBetween(Window.unboundedPreceding, -1)
        ranked = groups.withColumn("moved", F.coalesce(F.sum("n").over(before), F.lit(0))).where("n > 1")
        joined = start.join(ranked, ["hash", "place", "next_hash", "next_place"]).select(
            "row_key", "line", "at", "size", "hash", (F.col("place") + F.col("moved")).alias("place"), (F.col("first") < F.col("at")).alias("is_later")
        )
        now = materialize(joined, f"{folder}/runs-of-{length}")
        later = now.where(F.col("is_later") & (F.col("size") >= LEAST_CHARS)).select("row_key", "line", F.lit(length).alias("n_lines"))
        found = later if found is None else found.union(later)
        if now.isEmpty():
            return found
        following = now.select("row_key", (F.col("line") - length).alias("line"), F.col("hash").alias("next_hash"), F.col("place").alias("next_place"), F.col("size").alias("more"))
        start = now.join(following, ["row_key", "line"]).select("row_key", "line", "at", (F.col("size") + F.col("more")).alias("size"), "hash", "place", "next_hash", "next_place")
        length *= 2


def repeated_runs(keyed: DataFrame) -> DataFrame:
    """Maximal runs of lines to delete from each document: row_key, runs (array of first and last line).

    ``keyed`` has doc_id, text and row_key, the key of equal rows.
    """
    parts = keyed.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    lines = parts.select("row_key", "doc_id", "line", F.xxhash64("said").alias("hash"), F.length("said").alias("size"))
    often = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    blocks = _later_copies(lines.join(often, "hash", "left_semi").distinct(), run_folder(keyed.sparkSession, "line-dedup"))
    order = Window.partitionBy("row_key").orderBy("line", "n_lines")
    ends = F.max(F.col("line") + F.col("n_lines")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = blocks.withColumn("new", F.when(F.col("line") <= ends, 0).otherwise(1))
    runs = new.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row_key", "run")
    merged = runs.agg(F.min("line").alias("first"), (F.max(F.col("line") + F.col("n_lines")) - 1).alias("last"))
    return merged.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted: doc_id, n_lines, n_removed, text, row (the input row).

    Documents come in the order of their ids, nulls last.  A null text stays
    null and has no lines.  Repeated rows (equal id and text) are one
    document and come out once.  A document all of whose lines go has an
    empty text.  ``row`` is a struct of all input columns, whatever they are
    called.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed.select("row_key", "doc_id", "text"))
    inside = lambda i: F.exists("runs", lambda run: (run["first"] <= i) & (i <= run["last"]))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~inside(i))
    removed = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    once = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed.join(runs, "row_key", "left")
        .withColumn("nth", once)
        .where("nth = 1")
        .select(
            "doc_id",
            F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
            F.coalesce(removed, F.lit(0)).alias("n_removed"),
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            "row",
        )
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one has too."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row")
