"""Landing files that arrive late, batches without a valid line, and nested samples."""

from __future__ import annotations

import os
import time

from keyledger.plans import batch_tools, landing
from keyledger.streaming.landing_stream import ingest_stream

HEADER = "key,tpep_dropoff_datetime,trip_distance,total_amount\n"


def test_a_late_dated_file_still_arrives(spark, tmp_path):
    folder = tmp_path / "landing" / "cum_incr" / "batch=140"
    folder.mkdir(parents=True)
    for name, key in (("trips-00001.csv", 1), ("trips-00002.csv", 2)):
        (folder / name).write_text(f"{HEADER}{key},2026-03-01 10:00:00,1.5,10.0\n")
        if key == 1:
            assert ingest_stream(spark, f"{folder}/*.csv", str(tmp_path / "out")).count() == 1
        else:
            old = time.time() - 30 * 86400
            os.utime(folder / name, (old, old))
    assert {r.key for r in ingest_stream(spark, f"{folder}/*.csv", str(tmp_path / "out")).collect()} == {1, 2}


def test_a_batch_without_a_valid_line_gives_an_empty_table(spark, tmp_path):
    # A made-up broken line.
    rows = [("landing/cum_incr/batch=140/trips-00001.csv", 2, "no,line")]
    found = landing.ingest(spark.createDataFrame(rows, "file_name string, line_no int, line string"), str(tmp_path / "run"))
    assert found.count() == 0 and "total_amount" in found.columns
    assert spark.read.parquet(str(tmp_path / "run" / "quarantine")).count() == 1


def test_a_smaller_sample_is_part_of_a_larger_one(spark, sf01):
    keys = lambda n: {r.key for r in batch_tools.sample_exact_n(spark, sf01, n).collect()}
    assert len(keys(100)) == 100 and keys(100) < keys(1001)
