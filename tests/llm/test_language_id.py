"""Language identification on made-up languages: each has syllables of its own and a few that all share."""

from __future__ import annotations

import numpy as np
import pytest

from keyledger.llm import language_id

SYLLABLES = {"xa": ["ka", "to", "ri", "mu"], "xb": ["sch", "önt", "ver", "ung"], "xc": ["да", "не", "при", "сто"]}


def text(lang, words, seed):
    rng = np.random.default_rng(seed)
    syllables = [*SYLLABLES[lang], "en"]
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(lang, 40, i), lang) for lang in SYLLABLES for i in range(30)]
    odd = [(None, "xa"), ("no label", None), ("", "xb"), ("ka to", "xa")]
    return language_id.train(spark.createDataFrame(rows + odd, "text string, lang string"))


def test_unseen_texts(spark, model):
    rows = [(i, text(lang, 5 + i % 40, 1000 + i), lang) for lang in SYLLABLES for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.detect(table, model).collect()
    # Rows keep their order within a task, so the input can be told apart by id and language.
    assert sorted((r.doc_id, r.lang_pred) for r in found) == sorted((i, lang) for i, _, lang in rows)
    assert all(0 < r.score <= 1 for r in found)


def test_mixed_texts(spark, model):
    one, two = text("xa", 60, 7), text("xc", 30, 8)
    table = spark.createDataFrame([(1, one + " " + two), (2, one), (3, one + " 12 34 --- $$$ " + "KA TO")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.detect(table, model).collect()}
    assert [p.lang for p in found[1].languages] == ["xa", "xc"] and abs(found[1].score - 2 / 3) < 0.05
    assert [p.lang for p in found[2].languages] == [p.lang for p in found[3].languages] == ["xa"]


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 — 34 ¿?"), (None, "ka"), (4, "ka to"), (4, "ka to"), (5, text("xb", 300_000, 3))]
    table = spark.createDataFrame([(*r, "z", 1.0) for r in rows], "doc_id long, text string, lang_pred string, score double")
    found = sorted(((r.doc_id, r.lang_pred, r.score > 0) for r in language_id.detect(table, model).collect()), key=str)
    assert found == sorted([(1, "und", False), (2, "und", False), (3, "und", False), (None, "xa", True), (4, "xa", True), (4, "xa", True), (5, "xb", True)], key=str)


def test_without_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    untrained = language_id.train(none)
    assert language_id.detect(none, untrained).count() == 0
    row = language_id.detect(spark.createDataFrame([(1, "ka")], "doc_id long, text string"), untrained).first()
    assert (row.lang_pred, row.score, row.languages) == ("und", 0.0, [])


def test_more_languages_than_are_counted_at_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_LANGUAGES_HELD", 1)
    rows = [("aaa bbb", f"l{i % 5}") for i in range(50)]
    counted = language_id._run_counts(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    assert {(r.lang, r.n) for r in counted.where("run = -1").collect()} == {(f"l{i}", 10) for i in range(5)}
