"""Versioned tables on plain Parquet: create, commit, read by version, restore.

Layout under a table root::

    <root>/data/<generation>/attempts/v<n>-<id>/   one written version
    <root>/data/<generation>/ranged/               many versions as row ranges [_from, _to)
    <root>/data/<generation>/attempts/r<n>-<id>/   further versions as row ranges, from version n
    <root>/_log/<generation>-<n>.json              one commit per version, naming its data

A version counts only once its log file is written, after its data, so a
reader never sees a half-written version, and a writer that died before
committing leaves an attempt folder that nothing reads.  ``create`` replaces
a table by starting a new generation: earlier versions disappear from the
log's view, while their files stay untouched (nothing is deleted).

A version is stored as a full copy, or as row ranges that many versions share
(replays).  One writer at a time is assumed; unlike a transactional table format there is no
concurrency control.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

class VersionNotFoundError(LookupError):
    """The requested version was never committed (or was not completed)."""


class VersionedTable:
    """A table whose every write is kept as a numbered, readable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = None

    # -- log -----------------------------------------------------------------
    # The log is metadata: one small JSON file per committed version, written
    # and read by the driver through the Hadoop file system API, as table
    # formats keep their commit logs.  Creating a file that already exists
    # fails, so two writers cannot both commit the same version.
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def _data_path(self, generation: str, version: int | None = None) -> str:
        base = f"{self.root}/data/{generation}"
        return base if version is None else f"{base}/version={version}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._log_path)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self) -> list[dict]:
        if self._log_cache is None:
            jvm, path, fs = self._fs()
            rows = []
            if fs.exists(path):
                for status in fs.listStatus(path):
                    name = status.getPath().getName()
                    if not name.endswith(".json"):
                        continue
                    stream = fs.open(status.getPath())
                    try:
                        rows.append(json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
                    finally:
                        stream.close()
            self._log_cache = rows
        return self._log_cache

    def _generation(self) -> str | None:
        entries = [e for e in self._entries() if e["version"] == 0]
        if not entries:
            return None
        return max(entries, key=lambda e: e["committed_at"])["generation"]

    def _current(self) -> list[dict]:
        gen = self._generation()
        return sorted((e for e in self._entries() if e["generation"] == gen), key=lambda e: e["version"])

    def _append_log(self, generation: str, rows: Sequence[tuple], layout: str = "copy") -> None:
        jvm, path, fs = self._fs()
        fs.mkdirs(path)
        for row in rows:
            v, op, b, n = row[:4]
            entry = {
                "path": row[4] if len(row) > 4 else None,
                "generation": generation,
                "version": int(v),
                "operation": op,
                "batch_seq": None if b is None else int(b),
                "row_count": int(n),
                "layout": layout,
                "committed_at": time.time_ns(),
            }
            target = jvm.org.apache.hadoop.fs.Path(path, f"{generation}-{int(v):010d}.json")
            out = fs.create(target, False)
            try:
                out.write(bytearray(json.dumps(entry).encode("utf-8")))
            finally:
                out.close()
        self._log_cache = None

    def log(self) -> DataFrame:
        """The committed versions of the current generation: version, batch, operation, rows."""
        rows = [
            (e["version"], e["batch_seq"], e["operation"], e["row_count"]) for e in self._current()
        ]
        schema = "version INT, batch_seq INT, operation STRING, row_count BIGINT"
        return self.spark.createDataFrame(rows, schema)

    def entries(self) -> list[dict]:
        """Log entries of the current generation, by version."""
        return list(self._current())

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [e["version"] for e in self._current()]

    def latest_version(self) -> int:
        vs = self.versions()
        if not vs:
            raise VersionNotFoundError(f"table {self.root} has no committed version")
        return vs[-1]

    def applied_batches(self) -> list[int]:
        """Batch numbers recorded with the committed versions."""
        return [e["batch_seq"] for e in self._current() if e["batch_seq"] is not None]

    # -- writes --------------------------------------------------------------
    def _write(self, df: DataFrame, generation: str, version: int) -> tuple[str, int]:
        """Write a version's rows to a fresh attempt folder; return its path and row count.

        A writer that died before committing leaves an attempt that no log
        entry names: a retry writes beside it, and readers never see it.
        """
        path = f"{self._data_path(generation)}/attempts/v{version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.parquet(path).count()

    def create(self, df: DataFrame, batch_seq: int | None = None, operation: str = "create") -> int:
        """Replace the table (and the view of its earlier versions) with ``df`` as version 0."""
        generation = uuid.uuid4().hex
        path, n = self._write(df, generation, 0)
        self._append_log(generation, [(0, operation, batch_seq, n, path)])
        return 0

    def commit(self, df: DataFrame, operation: str = "merge", batch_seq: int | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        ``df`` may read earlier versions of this table: it is written to a
        new directory, never over what it reads.
        """
        gen = self._generation()
        if gen is None:
            return self.create(df, batch_seq, operation="create")
        version = self.latest_version() + 1
        path, n = self._write(df, gen, version)
        self._append_log(gen, [(version, operation, batch_seq, n, path)])
        return version

    def create_ranged(
        self,
        df: DataFrame,
        plan: Sequence[tuple[int, str, int | None]],
        first: str = "_from",
        until: str = "_to",
    ) -> None:
        """Store many versions at once, each distinct row once, as a new generation.

        Every row of ``df`` carries the first version holding it (``first``)
        and the first version no longer holding it (``until``, NULL when it
        lasts to the newest).  A version is read with a filter on that
        range, so storage grows with the number of row changes, not with
        table size times versions.  ``plan`` lists every version
        ``(version, operation, batch_seq)``, the first being 0.
        """
        generation = uuid.uuid4().hex
        self._write_ranged(df, generation, f"{self._data_path(generation)}/ranged", plan, first, until)

    def append_ranged(
        self,
        df: DataFrame,
        plan: Sequence[tuple[int, str, int | None]],
        first: str = "_from",
        until: str = "_to",
    ) -> None:
        """Store further versions at once, after those the table has.

        As in :meth:`create_ranged`; ``df`` also holds the rows of earlier
        versions that last, from the first new version on.
        """
        if [v for v, _, _ in plan] != list(range(self.latest_version() + 1, self.latest_version() + 1 + len(plan))):
            raise ValueError(f"new versions must follow version {self.latest_version()} without a gap")
        generation = self._generation()
        path = f"{self._data_path(generation)}/attempts/r{plan[0][0]}-{uuid.uuid4().hex[:12]}"
        self._write_ranged(df, generation, path, plan, first, until)

    def _write_ranged(self, df: DataFrame, generation: str, path: str, plan, first: str, until: str) -> None:
        (
            df.withColumn(first, F.col(first).cast("int"))
            .withColumn(until, F.col(until).cast("int"))
            .sortWithinPartitions(first)
            .write.mode("errorifexists")
            .parquet(path)
        )
        stored = self.spark.read.parquet(path)
        starts = stored.groupBy(F.col(first).alias("_v")).agg(F.count(F.lit(1)).alias("_d"))
        ends = stored.where(F.col(until).isNotNull()).groupBy(F.col(until).alias("_v")).agg(
            (-F.count(F.lit(1))).alias("_d")
        )
        deltas = {}
        for r in starts.unionByName(ends).groupBy("_v").agg(F.sum("_d").alias("_d")).collect():
            deltas[r["_v"]] = deltas.get(r["_v"], 0) + r["_d"]
        rows, running = [], 0
        for v, op, b in plan:
            running += deltas.get(v, 0)
            rows.append((v, op, b, running, path))
        self._append_log(generation, rows, layout="ranged")

    def replace_rows(
        self, df: DataFrame, keys: Sequence[str], operation: str = "merge", batch_seq: int | None = None
    ) -> int:
        """Write the next version: ``df`` in place of all rows that have one of its ``keys``.

        Rows of other keys, and rows whose key is NULL, are kept.  The stored
        rows are the streamed side of an anti join, so a small ``df`` does not
        move them.
        """
        if self._generation() is None:
            return self.create(df, batch_seq, operation=operation)
        kept = self.read().join(df.select(*keys).distinct(), list(keys), "left_anti")
        return self.commit(kept.unionByName(df), operation=operation, batch_seq=batch_seq)

    def restore(self, version: int) -> int:
        """Write the content of ``version`` as a new newest version."""
        df = self.read(version)
        entry = next(e for e in self._current() if e["version"] == version)
        return self.commit(df, operation="restore", batch_seq=entry["batch_seq"])

    # -- reads ---------------------------------------------------------------
    def _entry(self, version: int) -> dict:
        for e in self._current():
            if e["version"] == version:
                return e
        raise VersionNotFoundError(f"version {version} of {self.root} was never committed")

    def _copy_path(self, entry: dict) -> str:
        return entry.get("path") or self._data_path(entry["generation"], entry["version"])

    def _ranged(self, entry: dict) -> DataFrame:
        return self.spark.read.parquet(entry.get("path") or f"{self._data_path(entry['generation'])}/ranged")

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: newest); unknown versions raise."""
        current = self._current()
        if not current:
            raise VersionNotFoundError(f"table {self.root} has no committed version")
        if version is None:
            version = current[-1]["version"]
        entry = self._entry(version)
        if entry.get("layout") == "ranged":
            v = F.lit(int(version))
            return (
                self._ranged(entry)
                .where((F.col("_from") <= v) & (F.col("_to").isNull() | (F.col("_to") > v)))
                .drop("_from", "_to")
            )
        return self.spark.read.parquet(self._copy_path(entry))

    @staticmethod
    def _segments(entries: list[dict]) -> list[list[dict]]:
        """The entries of versions stored as row ranges, grouped by the files that hold them."""
        by_path: dict = {}
        for e in entries:
            if e.get("layout") == "ranged":
                by_path.setdefault(e.get("path"), []).append(e)
        return list(by_path.values())

    def read_ranges(self) -> DataFrame:
        """Every version at once, as rows with the versions ``[_from, _to)`` that hold them.

        ``_to`` is NULL for rows of the newest version.  A row that lasts over
        several files has one range in each of them.
        """
        current = self._current()
        newest = self.latest_version()
        parts = []
        for segment in self._segments(current):
            end = segment[-1]["version"] + 1
            until = F.col("_to") if end > newest else F.coalesce("_to", F.lit(end))
            parts.append(self._ranged(segment[0]).withColumn("_to", until))
        for e in current:
            if e.get("layout") != "ranged":
                v = e["version"]
                end = F.lit(v + 1 if v < newest else None).cast("int")
                parts.append(self.read(v).withColumns({"_from": F.lit(v), "_to": end}))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_versions(
        self, below: int | None = None, version_col: str = "version", order: Sequence[str] = (), partitions: int | None = None
    ) -> DataFrame:
        """Every committed version under ``below`` (default: all) in one result, tagged by version.

        Copied versions are partitions of one directory, so the version
        filter prunes whole directories before any file is opened; ranged
        rows are expanded over the wanted versions they span.  With ``order``,
        the result lies in ``partitions`` range partitions of these columns: a
        row is moved there once, before it is expanded.
        """
        current = self._current()
        wanted = [e for e in current if below is None or e["version"] < below]
        if not wanted:
            raise VersionNotFoundError(f"no committed version of {self.root} below {below}")
        if order:
            newest = F.lit(wanted[-1]["version"])
            rows = self.read_ranges().where(F.col("_from") <= newest).repartitionByRange(partitions, *order)
            last = F.least(F.coalesce(F.col("_to") - F.lit(1), newest), newest)
            held = F.explode(F.sequence("_from", last)).alias(version_col)
            return rows.select(held, *[c for c in rows.columns if c not in ("_from", "_to")])
        parts = []
        for e in wanted:
            if e.get("layout") == "ranged":
                continue
            df = self.read(e["version"]).withColumn(version_col, F.lit(int(e["version"])))
            parts.append(df.select(version_col, *[c for c in df.columns if c != version_col]))
        for segment in self._segments(wanted):
            lo, hi = segment[0]["version"], segment[-1]["version"]
            rows = self._ranged(segment[0]).where(
                (F.col("_from") <= F.lit(hi)) & (F.col("_to").isNull() | (F.col("_to") > F.lit(lo)))
            )
            last = F.least(F.coalesce(F.col("_to") - F.lit(1), F.lit(hi)), F.lit(hi))
            first = F.greatest(F.col("_from"), F.lit(lo))
            rows = rows.withColumn(version_col, F.explode(F.sequence(first, last))).drop("_from", "_to")
            parts.append(rows.select(version_col, *[c for c in rows.columns if c != version_col]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
