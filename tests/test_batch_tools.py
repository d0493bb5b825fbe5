"""Batch tools against plain-Python versions of the same rules."""

from __future__ import annotations

import brute
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from keyledger.operators import batches as B
from keyledger.operators.numbering import with_position
from keyledger.plans import batch_tools as T
from keyledger.plans import common as C

LINE = ["key", "batch_seq", "line_no", "tpep_dropoff_datetime", "trip_distance", "total_amount"]


def _feed(d):
    return brute.read_rows(f"{d}/trip_feed.parquet")


def test_first_seen(spark, data_dir):
    assert_same_rows(T.first_seen_per_key(spark, data_dir), brute.first_seen(_feed(data_dir)), LINE)


def test_dedupe_keep_last(spark, data_dir):
    assert_same_rows(T.batch_dedupe_keep_last(spark, data_dir), brute.dedupe_last_per_batch(_feed(data_dir)), brute.FEED_COLS)


def test_consolidate(spark, data_dir):
    feed = _feed(data_dir)
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    exp = brute.consolidate(feed, man, deleted=0)
    got = T.consolidate_batches(spark, data_dir)
    assert_same_rows(got, exp, ["key", *brute.TRIP])
    assert sum(1 for r in got.collect() if r["key"] is None) == (1 if any(r["key"] is None for r in exp) else 0)


def test_filters_and_revise(spark, data_dir):
    feed = _feed(data_dir)
    assert_same_rows(T.filter_key_range(spark, data_dir), [r for r in feed if r["key"] is not None and 1000 < r["key"] <= 200000], brute.FEED_COLS)
    assert_same_rows(T.filter_exclude_key(spark, data_dir), [r for r in feed if r["key"] != 0], brute.FEED_COLS)
    exp = []
    for r in feed:
        if r["batch_seq"] == 139:
            a = r["total_amount"]
            exp.append({**r, "total_amount": None if a is None else (a * 1.1) * 1.1})
    assert_same_rows(T.revise_amount(spark, data_dir), exp, LINE)


def test_revise_compounds_unrounded(spark):
    df = spark.createDataFrame([(1, 16.55)], "key BIGINT, total_amount DOUBLE")
    once = B.revise(df, 1.1, 1).first()["total_amount"]
    twice = B.revise(df, 1.1, 2).first()["total_amount"]
    assert once == 16.55 * 1.1 == 18.205000000000002
    assert twice == (16.55 * 1.1) * 1.1 == 20.025500000000005


def test_assign_row_key_is_file_order(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/trip_source.parquet").to_pylist()
    rows.sort(key=lambda r: (r["src_file"], r["src_row"]))
    exp = [{"key": i, **r} for i, r in enumerate(rows)]
    got = T.assign_row_key(spark, data_dir)
    assert_same_rows(got, exp, ["key", "src_file", "src_row", "total_amount"])
    proj = T.project_batch_columns(spark, data_dir)
    assert proj.columns == ["key", *brute.TRIP]
    assert_same_rows(proj, exp, ["key", *brute.TRIP])


def test_with_position_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast((id * 7919) % 5000 as int) as k", "cast(id % 3 as string) as f")
    got = with_position(df, ["f", "k"], name="pos", start=1, partitions=13).collect()
    exp = sorted((r["f"], r["k"]) for r in df.collect())
    assert sorted((r["pos"], r["f"], r["k"]) for r in got) == [(i + 1, f, k) for i, (f, k) in enumerate(exp)]


def test_sample_exact_n(spark, data_dir):
    a = T.sample_exact_n(spark, data_dir, n=8, seed=7).collect()
    b = T.sample_exact_n(spark, data_dir, n=8, seed=7).collect()
    c = T.sample_exact_n(spark, data_dir, n=8, seed=8).collect()
    assert len(a) == 8 and len({r["key"] for r in a}) == 8
    assert sorted(a) == sorted(b)
    assert sorted(r["key"] for r in a) != sorted(r["key"] for r in c)
    keyed = {r["key"]: r for r in T.project_batch_columns(spark, data_dir).collect()}
    assert all(keyed[r["key"]] == r for r in a)


def test_sample_larger_than_input(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "key BIGINT")
    assert sorted(r["key"] for r in B.sample_n(df, 8, 1, ["key"]).collect()) == list(range(5))


def test_preview_and_sort(spark, data_dir):
    feed = _feed(data_dir)
    man = brute.read_rows(f"{data_dir}/feed_batches.parquet")
    state = sorted(brute.sync_versions(feed, man)[-1][1], key=lambda r: r["key"])
    got = T.preview_top_n(spark, data_dir).orderBy("row_pos").collect()
    assert [r["row_pos"] for r in got] == list(range(1, min(20, len(state)) + 1))
    assert [r["key"] for r in got] == [r["key"] for r in state[:20]]
    hist = sorted(brute.history(feed, man), key=lambda r: (r["key"], r["effectiveDate"]))
    ordered = T.sort_by_key(spark, data_dir).collect()
    assert [r["row_pos"] for r in ordered] == list(range(1, len(hist) + 1))
    assert [(r["key"], r["effectiveDate"]) for r in ordered] == [(r["key"], r["effectiveDate"]) for r in hist]


def test_keep_one_null_keys_form_one_group(spark):
    df = spark.createDataFrame(
        [(None, 1, 10.0), (None, 2, 11.0), (5, 1, 1.0), (5, 3, 2.0)], "key BIGINT, seq INT, v DOUBLE"
    )
    last = {r["key"]: r["v"] for r in B.keep_one(df, ["key"], ["seq"], "last").collect()}
    first = {r["key"]: r["v"] for r in B.keep_one(df, ["key"], ["seq"], "first").collect()}
    assert last == {None: 11.0, 5: 2.0}
    assert first == {None: 10.0, 5: 1.0}


@pytest.mark.parametrize("in_order", [False, True])
def test_lines_gathered_by_key_give_the_same_events(spark, tmp_path, monkeypatch, in_order):
    # Made-up lines: key 0 fills half of them, some have no key or amount, and a third are read twice.
    columns = ["IF(id % 2 = 0, 0, IF(id % 7 = 0, NULL, id % 90)) AS key", "CAST(100 + id DIV 500 AS INT) AS batch_seq", "id AS line_no"]
    values = ["timestamp_ntz'2024-01-01' AS tpep_dropoff_datetime", "1.0D AS trip_distance", "IF(id % 5 = 0, NULL, CAST(id AS DOUBLE)) AS total_amount"]
    lines = spark.range(2000).selectExpr(*columns, *values)
    lines.unionByName(lines.where("line_no % 3 = 0")).write.parquet(f"{tmp_path}/trip_feed.parquet")
    expected = C.events(spark, str(tmp_path)).collect()
    monkeypatch.setattr(C, "LINES_PER_TASK", 100)
    gathered = C.events(spark, str(tmp_path), in_order=in_order)
    assert_same_rows(gathered, [r.asDict() for r in expected])
    homes = gathered.select("key", F.spark_partition_id().alias("task")).distinct()
    assert homes.count() == len({r.key for r in expected}) and homes.select("task").distinct().count() > 5
