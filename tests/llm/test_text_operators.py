"""Training data operators against plain brute-force versions, on small invented texts with odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyledger.llm import (
    chat_format,
    decontamination,
    license_scan,
    line_dedup,
    lm_scoring,
    near_dedup,
    nearest_neighbours,
    packing,
    substring_dedup,
    text_arrays,
    toxicity,
)

LONG = " ".join(f"word{i}" for i in range(60))

#: Made up for the tests: copies, near copies, nulls, empty and odd texts, and a repeated row.
ROWS = [
    (1, LONG),
    (2, LONG),
    (3, LONG + " and one more"),
    (4, None),
    (5, ""),
    (6, "  \n\t "),
    (7, "Short é text"),
    (7, "Short é text"),
    (None, "no id here\nAll rights reserved."),
    (8, "first\n" + LONG + "\nAll rights reserved. Licensed under the Apache License, Version 2.0"),
    (9, "x" * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that operators use themselves.
    rows = [(i, t, 1, "z") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, row_key int, score string")


def words(text):
    return (text or "").encode().split()


def test_words_and_hashes():
    texts = [t for _, t in ROWS]
    found = text_arrays.texts_of(pa.array(texts)).words()
    spans = [bytes(found.texts.data[a:b]) for a, b in zip(found.start, found.end)]
    assert spans == [w for t in texts for w in words(t)]
    assert len(set(found.hashes().tolist())) == len(set(spans))


def test_repeated_passages(docs):
    size, rows = 35, [(i, words(t)) for i, t in ROWS]
    times = Counter(tuple(w[a : a + size]) for _, w in rows for a in range(len(w) - size + 1))
    expected = Counter()
    for i, w in rows:
        gone = {a + k for a in range(len(w) - size + 1) if times[tuple(w[a : a + size])] > 1 for k in range(size)}
        expected[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, substring_dedup.remove_repeated_passages(docs).collect())) == expected


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (None, None)} <= found


def test_parity_sketches_never_exceed_the_difference():
    random = np.random.default_rng(5)
    pool = random.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(random.choice(pool, n)) for n in (0, 1, 5, 60, 300, 900)]
    found = near_dedup.parities(np.concatenate(sets), np.append(0, np.cumsum([len(x) for x in sets])))
    for a, x in zip(sets, found):
        for b, y in zip(sets, found):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
    assert np.bitwise_count(found[0] ^ found[2]).sum() == 5


def test_packing_round_trip(docs):
    tokenizer = packing.read_tokenizer()
    encoding = packing.byte_level_encoding(tokenizer)
    pieces = packing.pack(docs.where("doc_id <> 7"), tokenizer, room=64).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        texts.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    assert {i: encoding.decode(x[:-1]) for i, x in texts.items()} == {i: t or "" for i, t in ROWS if i not in (7, None)}
    places = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == places.get(p.sequence_id, 0)
        places[p.sequence_id] = p.offset + p.length
    assert max(places.values()) <= 64


def test_fill_is_closest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 40, 8).tolist()
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        assert sum(packing.fill(Counter(lengths), 60)) == max(s for s in sums if s <= 60)


def test_licences(docs):
    found = {r.doc_id: r for r in license_scan.license_notices(docs).collect()}
    assert [p.label for p in found[None].places] == ["reserved"]
    assert {b.label for b in found[8].blocks} == {"apache"}
    assert found[4].n_words == 0 and found[4].blocks == []


def test_licences_across_line_breaks_and_blocks(spark):
    # Made-up texts: notices wrapped as in source headers, and a long template at every place of a long line.
    mit, bsd = license_scan.TEMPLATES["mit-notice"], license_scan.TEMPLATES["bsd"]
    wrapped = [mit.replace("a copy ", "a copy\n * "), bsd.replace("without ", "without\n# ")]
    long = " ".join(f"term{i}" for i in range(100))
    rows = [*enumerate(wrapped), *((10 + k, "x " * k + long + " y" * 300) for k in range(0, 200, 9))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.license_notices(table, license_scan.TEMPLATES | {"long": long}).collect()
    labels = {r.doc_id: {b.label for b in r.blocks} for r in found}
    assert labels == {0: {"mit-notice"}, 1: {"bsd"}} | {i: {"long"} for i, _ in rows[2:]}


def test_scattered_words_are_no_notice(spark):
    # Made-up texts that hold all words of a short template, but far apart or in passing.
    texts = [
        "The report was released on Monday. Students at MIT said the driving license rules under review are unclear.",
        "The Apache helicopter flew under the bridge; a new version is licensed for export, says the owner of that driving license.",
        "Code here is released under the MIT license.",
    ]
    found = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(b.label, b.first_word) for b in r.blocks] for r in found} == {0: [], 1: [], 2: [("mit", 3)]}


def test_packing_texts_that_are_hard_to_split(spark):
    from tokenizers import Tokenizer

    tokenizer = packing.read_tokenizer()
    texts = [" " * 2_000_000 + "end", "\n" * 1_200_000, "plain <|endoftext|> text  with   spaces"]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    plain = Tokenizer.from_str(tokenizer)
    assert found == {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def brute_language_model(rows, model):
    """Scores of (text, learned) rows by plain counts, those of pairs and triples rounded to levels, with the weights of ``model``."""
    split = lambda text: [w.lower() for w in words(text)] + [b"\n"]
    counts = Counter(tuple(t[i : i + n]) for text, learned in rows if learned for t in [split(text)] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    single = {w: n for w, n in counts.items() if len(w) == 1}
    rounded = lambda n: n if n < 2 else int(np.ceil(lm_scoring.counts_of(lm_scoring.levels_of(np.array(n), 2.0), 2.0) - 1e-6))
    counts = Counter({w: n if len(w) == 1 else rounded(n) for w, n in counts.items()})
    total, times = sum(single.values()), Counter(single.values())
    discount = times[1] / (times[1] + 2 * times[2]) if times[1] and times[2] else 0.5
    out = []
    for text, _ in rows:
        t, base, score = split(text), 0.0, []
        for i in range(len(t)):
            n = lambda k, end=i + 1: counts[tuple(t[end - k : end])] if end >= k > 0 else 0
            base += np.log10((n(1) + 1) / (total + len(single) + 1))
            shares = [max(n(1) - discount, 0) / total if n(1) else discount * len(single) / total]
            if i > 0 and n(1, i):
                shares.append(n(2) / n(1, i))
            if i > 1 and n(2, i):
                shares.append(min(n(3) / n(2, i), 1))
            weights = [(1.0,), model.pair_weights, model.triple_weights][len(shares) - 1]
            score.append(np.log10(np.dot(weights, shares)))
        out.append((len(t), sum((w,) in single for w in t), base, score))
    return (total, len(single)), out


@pytest.mark.parametrize("group_bytes", [8 << 20, 300])
def test_language_model(spark, monkeypatch, group_bytes):
    # Made-up texts; with small groups and parts, requests of many groups meet in many parts.
    monkeypatch.setattr(lm_scoring, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(lm_scoring, "COUNTED_BYTES", group_bytes)
    rng = np.random.default_rng(3)
    texts = [*(t for _, t in ROWS), *(" ".join(f"w{i}" for i in rng.zipf(1.5, 25) % 40) for _ in range(60)), "never seen Before"]
    rows = [(text, i % 5 != 1 and i < len(texts) - 1) for i, text in enumerate(texts)]
    table = spark.createDataFrame([(i, t, learned, 1) for i, (t, learned) in enumerate(rows)], "doc_id long, text string, learned boolean, score int")
    scores, model = lm_scoring.score(table, table.learned)
    found = {r.doc_id: r for r in scores.collect()}
    sizes, expected = brute_language_model(rows, model)
    assert (model.tokens, model.types) == sizes and len(found) == len(rows)
    for i, (n, known, base, score) in enumerate(expected):
        assert (found[i].n_tokens, found[i].n_known) == (n, known)
        assert found[i].base_score == pytest.approx(base)
    # The filter answers a few probes in a thousand wrongly.
    assert np.mean([np.isclose(found[i].score, sum(score)) for i, (*_, score) in enumerate(expected)]) > 0.9


def test_probabilities_of_the_language_model(spark):
    # Made-up texts.  The words that can follow a history, an unseen one and the end have probabilities that together make one.
    texts = ["a b c a b d", "a b c", "b c a", "c a b c d", "d a"] * 4 + ["rare", "words", "come", "once"]
    seen = sorted({w for t in texts for w in t.split()})
    after = ["a b", "d", "b"]
    asked = [(h, f"{h} {w}") for h in after for w in [*seen, "neverseen"]]
    rows = [*((i, t, True) for i, t in enumerate(texts)), *((100 + i, t, False) for i, (_, t) in enumerate(asked)), *((200 + i, h, False) for i, h in enumerate(after))]
    table = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    scores, model = lm_scoring.score(table, table.learned)
    found = {r.doc_id: r.score for r in scores.collect()}
    expected = {i: score for (i, _, _), (*_, score) in zip(rows, brute_language_model([r[1:] for r in rows], model)[1])}
    assert np.mean([np.isclose(found[i], sum(score)) for i, score in expected.items()]) > 0.9
    for i, h in enumerate(after):
        following = [expected[100 + k][len(h.split())] for k, (of, _) in enumerate(asked) if of == h] + [expected[200 + i][-1]]
        assert 0.5 < (10.0 ** np.array(following)).sum() < 1.05


def likeliest_weights(texts, model):
    """Mixing weights by expectation maximisation over each token of ``texts``, left out of its own counts."""
    split = [[w.lower() for w in words(text)] + [b"\n"] for text in texts]
    counts = Counter(tuple(t[i : i + n]) for t in split for n in (1, 2, 3) for i in range(len(t) - n + 1))
    rounded = lambda n: n if n < 2 else int(np.ceil(lm_scoring.counts_of(lm_scoring.levels_of(np.array(n), 2.0), 2.0) - 1e-6))
    shares = {2: [], 3: []}
    for t in split:
        for i in range(1, len(t)):
            n = lambda k, end=i + 1: counts[tuple(t[end - k : end])] if k == 1 else rounded(counts[tuple(t[end - k : end])])
            ratio = lambda x, of: min((x - 1) / (of - 1), 1) if of > 1 else 0
            word = max((n(1) - 1 - model.discount) / model.tokens, 0.5 / model.tokens)
            shares[min(i, 2) + 1].append([word, ratio(n(2), n(1, i)), *([ratio(n(3), n(2, i))] if i > 1 else [])])
    for x in map(np.array, shares.values()):
        weights = np.full(x.shape[1], 1 / x.shape[1])
        for _ in range(30):
            weights = (weights * x / (x @ weights)[:, None]).mean(axis=0)
        yield np.maximum(weights, 0.01) / np.maximum(weights, 0.01).sum()


def test_mixing_weights_come_from_all_training_texts(spark, monkeypatch):
    # Made-up texts: some repeat whole phrases, others are words in any order, so that a few groups of texts do not stand for all.
    monkeypatch.setattr(lm_scoring, "GROUP_BYTES", 400)
    rng = np.random.default_rng(5)
    phrases = [" ".join(f"w{i}" for i in rng.integers(0, 30, 12)) for _ in range(4)]
    texts = [phrases[rng.integers(4)] if i % 3 else " ".join(f"w{i}" for i in rng.integers(0, 30, 40)) for i in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, model = lm_scoring.score(table, table.doc_id >= 0)
    pairs, triples = likeliest_weights(texts, model)
    assert model.pair_weights == pytest.approx(pairs, abs=0.01)
    assert model.triple_weights == pytest.approx(triples, abs=0.01)


def test_filter_levels():
    items = text_arrays.mix(np.arange(3000, dtype=np.uint64))
    counts = np.random.default_rng(2).integers(1, 1000, 3000)
    held = lm_scoring.LogFrequencyFilter(items[:2000], counts[:2000], 1.0)
    ratio = counts[:2000] / held.count(held.levels(items[:2000]))
    assert np.mean((ratio >= 0.999) & (ratio < lm_scoring.LEVEL_RATIO + 0.001)) > 0.99
    assert np.mean(held.levels(items[2000:]) > 0) < 0.01


def test_lines(docs):
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[1].n_removed == 0 and found[2].text == "" and found[8].n_removed == 1
    assert found[4].text is None and found[8].row.score == "z"


def test_benchmark_items(spark, docs):
    edited = LONG.replace("word30 ", "ward30 ")
    items = spark.createDataFrame([(1, edited), (2, "words that no document has at all"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 1, 1), (2, 1, 1), (3, 1, 1), (8, 1, 1)}


def edited(text, share, random):
    """``text`` with a share of its characters replaced, left out or followed by another."""
    text = list(text)
    for _ in range(int(share * len(text))):
        i, char = random.integers(len(text)), "abcdefghij "[random.integers(11)]
        text[i : i + 1] = [[char], [], [text[i], char]][random.integers(3)]
    return "".join(text)


def test_edited_benchmark_items(spark):
    # Made-up items of 10 to 40 words, each edited and put between other words; all other documents are clean.
    random = np.random.default_rng(8)
    said = lambda n: " ".join("".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 9))) for _ in range(n))
    items = [said(n) for n in random.integers(10, 40, 60)]
    rows = [(1000 * k + i, f"{said(50)} {edited(item, share, random)} {said(50)}") for k, share in enumerate((0, 0.05, 0.1, 0.14)) for i, item in enumerate(items)]
    rows += [(9000 + i, said(150)) for i in range(100)]
    read = lambda rows, names: spark.createDataFrame(rows, names)
    found = decontamination.find_items(read(rows, "doc_id long, text string"), read(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(r.doc_id % 1000 == r.item_id and r.doc_id < 9000 for r in found)
    assert [sum(r.doc_id // 1000 == k for r in found) >= least * len(items) for k, least in enumerate((1, 1, 0.95, 0.9))] == [True] * 4


def test_runs_of_characters_rule_out_no_edited_copy():
    random = np.random.default_rng(9)
    for size in (9, 30, 200):
        item = random.integers(97, 105, size).astype(np.uint8)
        regions = np.stack([np.resize(np.frombuffer(edited(item.tobytes().decode(), share, random).encode(), np.uint8), size + 9) for share in random.random(200) / 3])
        near = decontamination.edit_distances(item, regions) <= size // 7
        assert near.any() and decontamination.may_hold(item, regions, size // 7)[near].all()


def test_short_benchmark_items_and_long_documents(spark):
    # Made-up texts; the last one has 2 MB.
    texts = ["say Yes", "yesterday", "(yes)", "blue\nwhale.", "blue whales", None, "", "a b " * 500_000 + "blue whale"]
    items = [(1, "yes"), (2, " Blue whale "), (3, ""), (4, None), (5, "x")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_items(table, benchmark).collect()}
    assert found == {(0, 1, 0), (2, 1, 0), (3, 2, 0), (7, 2, 0)}
    assert {r.doc_id for r in decontamination.without_items(table, benchmark).collect()} == {1, 4, 5, 6}
    assert decontamination.without_items(table, benchmark.limit(0)).count() == len(texts)


def test_conversations(spark):
    # Made-up chat turns: conversation 1 is an early snapshot of 2, and 3 equals 2.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yo"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"), (None, 0, "user", "?"), (4, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.text for r in chat_format.render(chat_format.maximal_conversations(table)).collect()}
    assert found == {2: "<|user|>\nhi<|end|>\n<|assistant|>\nyo<|end|>", 4: "<|unknown|>\n<|end|>"}


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 8)).astype(np.float32)
    x[7] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    far = np.sqrt(((x[:, None].astype(float) - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    expected = {(q, int(i)) for q in range(0, 300, 50) for i in np.argsort(far[q], kind="stable")[:10]}
    assert len({(r.query_id, r.vec_id) for r in found} & expected) >= 0.9 * len(expected)


def test_toxicity_on_unseen_texts():
    # Made-up texts: a "toxic" one holds a word with the stem "badword".
    rng = np.random.default_rng(5)
    labels = np.arange(600) % 3 == 0
    texts = [" ".join([*(f"w{i}" for i in rng.integers(0, 300, 30)), *([f"badword{rng.integers(9)}"] * int(t))]) for t in labels]
    network = toxicity.train(texts[:450], labels[:450].astype(int), 1 / 3)
    logits, _ = network.text_logits(toxicity.windows_of(text_arrays.texts_of(pa.array(texts[450:]))), 150)
    assert np.mean((network.scores(logits) >= 0.5) == labels[450:]) > 0.95


def test_toxicity_training_with_repeated_ids_and_without_texts(spark):
    # Made-up texts; every id comes twice, and the lesser text counts.
    texts = [f"badword{i} b" if i % 3 == 0 else f"plain{i} b" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i, "z " + t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    every = labels.doc_id.isNotNull()
    expected = toxicity.train(texts, np.array([int(i % 3 == 0) for i in range(60)]), 1 / 3)
    np.testing.assert_allclose(toxicity.train_on(docs, labels, every).p["word"], expected.p["word"], atol=1e-3)
    unlearned = toxicity.train_on(docs.limit(0), labels, every)
    assert toxicity.without_toxic(docs, unlearned).count() == docs.count()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (
        near_dedup.near_duplicates(none),
        substring_dedup.remove_repeated_passages(none),
        line_dedup.remove_repeated_lines(none),
        license_scan.license_notices(none),
        packing.pack(none, packing.read_tokenizer()),
        lm_scoring.score(none, none.doc_id > 0)[0],
    ):
        assert result.count() == 0
