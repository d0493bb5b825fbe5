"""Small tables built on the driver, planned as local relations.

A list of batch numbers is metadata, bounded by the number of batches.  As
a ``VALUES`` relation its exact size is known to the optimizer, which then
broadcasts it in joins on its own (a table made from an RDD has no size
estimate and would be joined by shuffling the large side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _sql_literal(value, kind: str) -> str:
    if value is None:
        return f"CAST(NULL AS {kind})"
    if kind == "BOOLEAN":
        return "TRUE" if value else "FALSE"
    if kind in ("INT", "BIGINT"):
        return f"CAST({int(value)} AS {kind})"
    raise TypeError(f"local tables hold integers and booleans, not {kind}")


def local_table(spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A ``VALUES`` relation of integer and boolean columns ``[(name, type), ...]``."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    if not rows:
        return spark.createDataFrame([], ddl)
    values = ", ".join("(" + ", ".join(_sql_literal(v, t) for v, (_, t) in zip(r, columns)) + ")" for r in rows)
    names = ", ".join(f"`{n}`" for n, _ in columns)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])
