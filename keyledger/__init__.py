"""keyledger: keyed tables kept up to date from numbered batches, on Spark.

A batch is either cumulative (the full state: a live key it lacks is deleted)
or incremental (new and revised rows only).  The library turns such batches
into three kinds of tables, all as DataFrame plans:

* latest-state tables (type 1), by whole-row upserts, with or without deletes;
* revision histories (type 2) with ``current``/``effectiveDate``/``endDate``;
* versioned snapshots on plain Parquet, readable by version number.

Modules:

* :mod:`keyledger.sources`   -- batch tables, CSV text, versioned table store.
* :mod:`keyledger.operators` -- batch tools, merges, histories, validation.
* :mod:`keyledger.functions` -- column expressions shared by the operators.
* :mod:`keyledger.plans`     -- end-to-end jobs over the trip feed tables.
* :mod:`keyledger.streaming` -- the same jobs fed by Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
