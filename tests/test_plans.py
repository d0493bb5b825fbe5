"""Physical plans: no Python UDFs, no cartesian products, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from keyledger.operators import history as H
from keyledger.plans import batch_tools as T
from keyledger.plans import common as C
from keyledger.plans import quality as Q
from keyledger.plans import replays
from keyledger.plans import revisions as R
from keyledger.plans import timelines
from keyledger.sources.versions import VersionedTable

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        C.feed_history,
        C.sync_state,
        C.upsert_state,
        R.history_as_of,
        R.batch_change_summary,
        R.state_counts_per_batch,
        R.cumulative_reconcile,
        R.history_invariant_violations,
        Q.key_validation_report,
        Q.feed_rejected_lines,
        T.first_seen_per_key,
        T.consolidate_batches,
    ],
)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, f"{job.__name__} plans {bad}"


def test_history_shuffles_twice(spark, sf001):
    text = plan(C.feed_history(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "hashpartitioning" in line]
    args = [line for line in text.splitlines() if line.strip().startswith("Arguments: hashpartitioning")]
    assert len(args) == 2, args or exchanges
    assert any("batch_seq" in a and "key" in a for a in args)
    assert "BroadcastHashJoin" in text


def test_filters_reach_the_scan(spark, sf001):
    assert "PushedFilters: [IsNotNull(key), GreaterThan(key,1000), LessThanOrEqual(key,200000)]" in plan(
        T.filter_key_range(spark, sf001)
    )
    text = plan(T.revise_amount(spark, sf001))
    assert "EqualTo(batch_seq,139)" in text
    assert "raw_extra" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_a_dominant_key_is_split_when_lines_are_rejected(spark, tmp_path):
    lines = spark.range(200_000).selectExpr("IF(id % 2 = 0, 0, id % 50000) AS key", "100 AS batch_seq", "id AS line_no")
    lines.write.parquet(f"{tmp_path}/trip_feed.parquet")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = Q.feed_rejected_lines(spark, str(tmp_path))
        assert len(found.collect()) == 200_000 - 25_001
        final = found._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_feed(spark, folder) -> str:
    """Five batches of 400 trips each, the last but one delivered late."""
    trips = "id % 400 AS key, CAST(100 + id DIV 400 AS INT) AS batch_seq, id AS line_no, timestamp_ntz'2024-01-01' AS tpep_dropoff_datetime"
    spark.range(2000).selectExpr(*trips.split(", "), "1.0D AS trip_distance", "CAST(id AS DOUBLE) AS total_amount").write.parquet(f"{folder}/trip_feed.parquet")
    late = "timestamp'2024-01-01' + make_dt_interval(IF(id = 3, 9, CAST(id AS INT))) AS delivered_at"
    spark.range(5).selectExpr("CAST(100 + id AS INT) AS batch_seq", late, "'incremental' AS kind").write.parquet(f"{folder}/feed_batches.parquet")
    return str(folder)


def test_tasks_of_the_known_history_grow_with_the_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    known = timelines.history_as_known(spark, small_feed(spark, tmp_path))
    # A key's rows of batches 100 and 101 are known as open, then as closed; that of 102 is closed at 104, then at 103.
    assert known.count() == 400 * (2 + 2 + 3 + 1 + 1)
    assert len(known.inputFiles()) == 20


def test_tasks_of_the_history_without_late_batches_grow_with_the_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    history = R.history_skip_late_batches(spark, small_feed(spark, tmp_path))
    # Batch 103 is refused.
    assert history.groupBy("effectiveDate").count().count() == 4 and history.count() == 1600
    assert len(history.inputFiles()) >= 20


@pytest.mark.parametrize(
    "job, builder",
    [
        (R.history_skip_late_batches, "build_history"),
        (timelines.late_batch_correction, "build_histories"),
    ],
)
def test_lines_are_not_gathered_by_batch(spark, tmp_path, monkeypatch, job, builder):
    """Lines meet the batch list by broadcast, also where Spark broadcasts nothing by itself."""
    plans, build = [], getattr(H, builder)
    monkeypatch.setattr(H, builder, lambda events, *rest, **named: plans.append(plan(events)) or build(events, *rest, **named))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        job(spark, small_feed(spark, tmp_path))
    finally:
        spark.conf.set(threshold, before)
    for text in plans:
        gathered = [line for line in text.splitlines() if line.strip().startswith("Arguments: hashpartitioning(batch_seq")]
        assert "BroadcastHashJoin" in text and all("key" in line for line in gathered), gathered
    assert plans


def test_a_resumed_table_moves_each_row_once(spark, tmp_path, monkeypatch):
    """Upserts use the lines as they lie by key; rows reach their place by key before they are repeated for each version."""
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    monkeypatch.setattr(replays, "ROWS_PER_TASK", 100)
    written, numbered = [], []
    for name in ("create_ranged", "append_ranged"):
        write = getattr(VersionedTable, name)
        monkeypatch.setattr(VersionedTable, name, lambda t, df, *rest, _write=write: written.append(plan(df)) or _write(t, df, *rest))
    place = replays.with_position
    monkeypatch.setattr(replays, "with_position", lambda df, *rest, **named: numbered.append(plan(df)) or place(df, *rest, **named))
    found = replays.resume_table_at_path(spark, small_feed(spark, tmp_path), f"{tmp_path}/table", 100, 103, 104)
    assert found.count() == 400 * 5
    for text in written:
        assert set(re.findall(r"hashpartitioning\(key#\w+, (\d+)\)", text)) == {"20"}
    tree, details = numbered[0].split("\n\n", 1)
    assert tree.index("Generate") < tree.index("Exchange") and "rangepartitioning(key" in details


def test_late_changes_move_the_feed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    plans, build = [], H.build_histories
    monkeypatch.setattr(H, "build_histories", lambda *given, **named: plans.append(plan(build(*given, **named))) or build(*given, **named))
    assert timelines.late_batch_correction(spark, small_feed(spark, tmp_path)).count() == 400 * 3
    # Only keys that fill a task by themselves are grouped before all lines move by key.
    moved = re.findall(r"Arguments: hashpartitioning\(([^)]*), \d+\)", plans[0])
    by_key = sorted(re.sub(r"#\w+", "", columns) for columns in moved if "key" in columns)
    assert by_key == ["key", "key, batch_seq"]


def test_the_sorted_history_moves_the_feed_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    given, place = [], T.with_position
    monkeypatch.setattr(T, "with_position", lambda df, *rest, **named: given.append(df) or place(df, *rest, **named))
    rows = T.sort_by_key(spark, small_feed(spark, tmp_path)).collect()
    assert [r.row_pos for r in rows] == list(range(1, 2001))
    assert [(r.key, r.effectiveDate) for r in rows] == [(key, batch) for key in range(400) for batch in range(100, 105)]
    text = plan(given[0].orderBy("key", "effectiveDate"))
    assert text.count("Arguments: rangepartitioning(") == 1 and not re.search(r"hashpartitioning\(key#\w+, \d", text)
