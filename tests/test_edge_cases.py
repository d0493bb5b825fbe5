"""Edge cases of the merge and history rules, on small invented tables."""

from __future__ import annotations

import pytest

from keyledger.operators import batches as B
from keyledger.operators import history as H
from keyledger.operators import merge as M
from keyledger.sources import storage
from keyledger.sources.versions import VersionedTable, VersionNotFoundError

EV = "key BIGINT, batch_seq INT, total_amount DOUBLE"
BL = "batch_seq INT, cumulative BOOLEAN"


def hist(spark, events, batches, **kw):
    ev = spark.createDataFrame(events, kw.pop("schema", EV))
    bl = spark.createDataFrame(batches, BL)
    out = H.build_history(ev, bl, **kw).collect()
    return sorted((r["key"], r["effectiveDate"], r["endDate"], r["current"]) for r in out)


def test_empty_incremental_batch_changes_nothing(spark):
    base = [(1, 1, 5.0), (2, 1, 6.0)]
    assert hist(spark, base, [(1, True), (2, False)]) == hist(spark, base, [(1, True)])


def test_empty_cumulative_batch_closes_everything(spark):
    got = hist(spark, [(1, 1, 5.0), (2, 1, 6.0)], [(1, True), (2, True)])
    assert got == [(1, 1, 2, False), (2, 1, 2, False)]


def test_a_b_a_gives_three_rows(spark):
    got = hist(spark, [(1, 1, 5.0), (1, 2, 6.0), (1, 3, 5.0)], [(1, False), (2, False), (3, False)])
    assert got == [(1, 1, 2, False), (1, 2, 3, False), (1, 3, None, True)]


def test_null_amount_on_both_sides_is_no_change(spark):
    got = hist(spark, [(1, 1, None), (1, 2, None), (1, 3, 4.0)], [(1, False), (2, False), (3, False)])
    assert got == [(1, 1, 3, False), (1, 3, None, True)]


def test_delete_and_return_with_same_amount(spark):
    events = [(1, 1, 5.0), (2, 1, 6.0), (2, 2, 6.0), (1, 3, 5.0)]
    got = hist(spark, events, [(1, True), (2, True), (3, False)])
    assert got == [(1, 1, 2, False), (1, 3, None, True), (2, 1, None, True)]
    ev = spark.createDataFrame(events, EV)
    h = H.build_history(ev, spark.createDataFrame([(1, True), (2, True), (3, False)], BL))
    assert H.as_of(h, 2).where("key = 1").count() == 0
    assert [r["effectiveDate"] for r in H.as_of(h, 3).where("key = 1").collect()] == [3]


def test_as_of_boundary_takes_newer_row(spark):
    ev = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0)], EV)
    h = H.build_history(ev, spark.createDataFrame([(1, False), (2, False)], BL))
    assert [r["total_amount"] for r in H.as_of(h, 2).collect()] == [6.0]
    assert [r["total_amount"] for r in H.as_of(h, 1).collect()] == [5.0]


def test_composite_key_and_several_tracked_columns(spark):
    schema = "a BIGINT, b STRING, batch_seq INT, x DOUBLE, y INT"
    events = [(1, "p", 1, 1.0, 1), (1, "p", 2, 1.0, 2), (1, "q", 2, 1.0, 1), (1, "p", 3, 1.0, 2)]
    ev = spark.createDataFrame(events, schema)
    bl = spark.createDataFrame([(1, False), (2, False), (3, False)], BL)
    out = H.build_history(ev, bl, keys=["a", "b"], tracked=["x", "y"]).collect()
    got = sorted((r["a"], r["b"], r["effectiveDate"], r["endDate"]) for r in out)
    assert got == [(1, "p", 1, 2), (1, "p", 2, None), (1, "q", 2, None)]


def test_continue_history_equals_one_pass(spark):
    events = [(1, 1, 5.0), (2, 1, 6.0), (1, 2, 7.0), (3, 3, 1.0), (2, 4, 6.0), (1, 4, 8.0)]
    batches = [(1, True), (2, False), (3, True), (4, False)]
    full = hist(spark, events, batches)
    ev = spark.createDataFrame(events, EV)
    bl = spark.createDataFrame(batches, BL)
    first = H.build_history(ev.where("batch_seq <= 2"), bl.where("batch_seq <= 2"))
    cont = H.continue_history(first, ev.where("batch_seq > 2"), bl.where("batch_seq > 2")).collect()
    assert sorted((r["key"], r["effectiveDate"], r["endDate"], r["current"]) for r in cont) == full


def test_upsert_empty_target_and_column_order(spark):
    target = spark.createDataFrame([], "key BIGINT, v DOUBLE, w STRING")
    source = spark.createDataFrame([("a", 2.0, 1), ("b", 3.0, None)], "w STRING, v DOUBLE, key BIGINT")
    out = M.upsert(target, source, ["key"])
    assert out.columns == ["key", "v", "w"]
    assert sorted(out.collect(), key=lambda r: str(r["key"])) == sorted(
        [(1, 2.0, "a"), (None, 3.0, "b")], key=lambda r: str(r[0])
    )


def test_null_source_key_is_inserted_every_time(spark):
    t = spark.createDataFrame([(None, 1.0), (1, 2.0)], "key BIGINT, v DOUBLE")
    s = spark.createDataFrame([(None, 1.0)], "key BIGINT, v DOUBLE")
    assert M.upsert(t, s, ["key"]).count() == 3


def test_versions_empty_and_unknown(spark):
    table = VersionedTable(spark, f"{storage.run_folder(spark, 't-versions')}/t")
    with pytest.raises(VersionNotFoundError):
        table.read()
    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "key BIGINT, v DOUBLE")
    table.create(df, batch_seq=1)
    table.commit(df.limit(0), batch_seq=2)
    assert table.read().count() == 0 and table.read(0).count() == 2
    with pytest.raises(VersionNotFoundError):
        table.read(5)
    table.create(df.limit(1), batch_seq=9)
    assert table.versions() == [0] and table.read().count() == 1
    log = table.log().collect()
    assert [(r["version"], r["batch_seq"], r["operation"], r["row_count"]) for r in log] == [(0, 9, "create", 1)]


def test_stamp_and_range_filters(spark):
    df = spark.createDataFrame([(1000,), (1001,), (200000,), (200001,), (None,)], "key BIGINT")
    assert sorted(r["key"] for r in B.key_range(df, 1000, 200000).collect()) == [1001, 200000]
    assert B.exclude_key(df, 1000).count() == 4
    s = B.stamp(df, 7).first()
    assert (s["current"], s["effectiveDate"], s["endDate"]) == (True, 7, None)


def test_replaced_rows(spark):
    table = VersionedTable(spark, f"{storage.run_folder(spark, 't-replace')}/t")
    schema = "key BIGINT, eff INT, v DOUBLE"
    table.create(spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (2, 1, 5.0), (None, 1, 7.0)], schema))
    table.replace_rows(spark.createDataFrame([(1, 3, 3.0), (1, 4, 4.0), (None, 2, 8.0)], schema), ["key"])
    rows = lambda *v: sorted((tuple(r) for r in table.read(*v).collect()), key=str)
    assert rows() == [(1, 3, 3.0), (1, 4, 4.0), (2, 1, 5.0), (None, 1, 7.0), (None, 2, 8.0)]
    assert rows(0) == [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 5.0), (None, 1, 7.0)]


def test_uncommitted_attempt_is_ignored(spark):
    root = f"{storage.run_folder(spark, 't-attempt')}/t"
    table = VersionedTable(spark, root)
    df = spark.createDataFrame([(1, 1.0)], "key BIGINT, v DOUBLE")
    table.create(df)
    gen = table.entries()[0]["generation"]
    # A write that died before its log entry: rows on disk, no commit.
    spark.createDataFrame([(9, 9.0)], "key BIGINT, v DOUBLE").write.parquet(f"{root}/data/{gen}/attempts/v1-deadbeef0000")
    assert table.commit(df.limit(0)) == 1
    assert table.read().count() == 0 and table.read(0).count() == 1
    assert sorted(r["key"] for r in table.read_versions().collect()) == [1]
