"""The corpus pipeline on small made-up tables: what each stage rejects goes, and clean documents stay."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


CLEAN = range(400)


def text(seed, words=120):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    item = text(9000, 30)
    passage = text(9001, 12) + "\n" + text(9002, 12)
    docs = {i: text(i) for i in CLEAN}
    docs |= {1000: docs[0], 1001: docs[1] + " more", 1002: text(1002) + " " + item + " " + text(1003)}
    docs |= {1004: text(1004) + "\n" + passage, 1005: text(1005) + "\n" + passage, 1006: None, 1007: ""}
    # The word "badword" stands for an insult.
    toxic = {i: " ".join(["badword" if k % 4 == 0 else w for k, w in enumerate(text(i, 40).split())]) for i in range(2000, 2200)}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in (docs | toxic).items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*CLEAN, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, toxic


def test_stages(spark, tables):
    folder, docs, toxic = tables
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == columns
        seen[name] = {r.doc_id: r for r in kept.collect()}
    assert not set(toxic) & set(seen["toxicity"]) and set(seen["toxicity"]) == set(docs)
    lines = seen["line_dedup"]
    assert lines[1004].text == docs[1004] and lines[1005].text == docs[1005].split("\n")[0]
    assert lines[1005].n_chars == len(lines[1005].text) and 1000 not in lines
    assert 1001 in lines and 1001 not in seen["near_dedup"] and 1 in seen["near_dedup"]
    assert 1002 in seen["near_dedup"] and 1002 not in seen["decontamination"]
    assert set(CLEAN) | {1004, 1005} <= set(seen["decontamination"])


def test_whole_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables[0]).collect()
    assert set(CLEAN) <= {p.doc_id for p in pieces}
    assert not {1000, 1001, 1002, *tables[2]} & {p.doc_id for p in pieces}
