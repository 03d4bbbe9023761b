"""Document operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontamination, fingerprints, language, language_models, licenses, mixing, near_duplicates, secrets, tokens, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, content string"


def table(spark, rows):
    """Documents with two extra columns whose names operators also use."""
    full = [(i, t, lang, source, None if t is None else len(t), 0.5, "x") for i, t, lang, source in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(rng, n):
    """Made-up words."""
    return " ".join("".join(rng.choice(["ba", "ki", "lo", "mu", "te", "ra", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and very long texts, and repeated rows."""
    rng = random.Random(3)
    text = prose(rng, 40)
    return [(1, text, "en", "a"), (1, text, "en", "a"), (None, None, None, None), (2, "", "en", "a"), (3, "!?", None, "b"),
            (4, prose(rng, 60_000), "de", "b"), (5, "é", "de", None), (5, text + " more", "de", "c")]


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for k in range(12):
        base = prose(rng, 120).split()
        for c in range(5):
            words = list(base)
            for _ in range(c * 2):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            rows.append((k * 5 + c, " ".join(words), "en", "a"))
    shingles = {i: {tuple(WORD.findall(t)[j:j + 5]) for j in range(len(WORD.findall(t)) - 4)} for i, t, _, _ in rows}
    label = {i: i for i in shingles}
    for _ in rows:
        for a in shingles:
            for b in shingles:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = by_id(near_duplicates.near_duplicate_classes(table(spark, rows)))
    assert {i: r["class_id"] for i, r in found.items()} == label
    kept = {r["doc_id"] for r in near_duplicates.drop_near_duplicates(table(spark, rows)).collect()}
    assert kept == set(label.values())


def test_signatures_estimate_weighted_similarity():
    a, b = {k: 1.0 + k % 3 for k in range(300)}, {k: 1.0 + k % 3 for k in range(100, 400)}
    expected = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in {*a, *b}) for i in {*a} & {*b})
    keys = [np.random.default_rng(5).integers(1, 1 << 62, 400).astype(np.uint64)[list(s)] for s in (a, b)]
    rows = near_duplicates.prob_min_hash(np.concatenate(keys), np.repeat([0, 1], 300), np.array([*a.values(), *b.values()]), 2, 4096)
    assert abs((rows[0] == rows[1]).mean() - expected) < 0.04


def test_secrets_by_owner(spark):
    # The credentials are made up for the test.
    shared, own = "AKIA" + "EXAMPLE1" * 2, "AKIA" + "Q7ZP" * 4
    rows = [(1, f"key {shared} x", "en", "a"), (2, f"é {shared}", "en", "b"), (3, f"password = 'hunter22' {own}", "en", "a"), (4, None, None, None)]
    found = by_id(secrets.scan_secrets(table(spark, rows), F.col("doc_id"), F.col("source")))
    assert [(s["start"], s["end"], s["owners"], s["live"]) for s in found[2]["spans"]] == [(2, 22, 2, False)]
    assert [(s["start"], s["end"], s["kind"], s["live"]) for s in found[3]["spans"]] == [(0, 20, 0, True), (22, 42, 1, True)]
    assert found[4]["spans"] == []
    masked = by_id(secrets.mask_secrets(table(spark, rows), F.col("doc_id"), F.col("source")))
    assert masked[1]["text"] == rows[0][1] and masked[3]["text"] == "[secret]' [secret]" and masked[4]["text"] is None


def test_toxic_texts_are_told_apart(spark):
    # Made-up insults between made-up words; half of the rows are held out.
    rng, insults = random.Random(2), ["grobnik", "vexling", "shurd"]
    rows = [(prose(rng, 60) + (" " + " ".join(f"{prose(rng, 3)} {rng.choice(insults)}" for _ in range(4)) if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(600)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "text string, toxic int"))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows[300:] + [(None, 0), ("", 0)], "text string, toxic int"), model).collect()
    right = [(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored]
    assert np.mean(right) > 0.97 and all(0 <= r["toxicity"] <= 1 for r in scored)


def test_leaks_within_edit_distance(spark):
    rng = random.Random(4)
    items = [(k, prose(rng, rng.choice([3, 6, 20, 45]))) for k in range(30)] + [(90, None), (91, "")]
    rows, expected = [], set()
    for k, text in items[:30]:
        words = text.split()
        edited = list(words)
        for _ in range(len(words) // 10):
            edited[rng.randrange(len(words))] = "replaced"
        wrong = [w if j % 3 else "other" for j, w in enumerate(words)]
        for c, body in enumerate((words, edited, wrong)):
            rows.append((k * 3 + c, f"{prose(rng, 30)} {' '.join(body)} {prose(rng, 30)}", "en", "a"))

    def edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    for i, text, _, _ in rows:
        expected |= {(i, k) for k, item in items[:30] if edits(item.split(), text.split()) <= int(0.2 * len(item.split()))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 7):
        found = decontamination.find_leaks(table(spark, rows), benchmark, block).collect()
        pairs = {(r["doc_id"], r["item_id"]) for r in found}
        assert pairs <= expected and len(pairs) >= 0.97 * len(expected)
    clean = {r["doc_id"] for r in decontamination.drop_leaking(table(spark, rows), benchmark).collect()}
    assert clean == {r[0] for r in rows} - {p[0] for p in pairs}


def test_leaks_with_their_longest_words_replaced(spark):
    # Made-up passages; all allowed edits hit the longest words.
    rng = random.Random(10)
    items, rows = [(k, prose(rng, 5 + k)) for k in range(60)], []
    for k, text in items:
        words = text.split()
        for at in sorted(range(len(words)), key=lambda w: -len(words[w]))[:len(words) // 5]:
            words[at] = f"name{at}"
        rows.append((k, f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}", "en", "a"))
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {k for k, _ in items} <= {r["doc_id"] for r in found if r["doc_id"] == r["item_id"]}


def test_mixture_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 20), rng.choice(["en", "de"]), "big" if i % 4 else "small") for i in range(2000)]
    share = lambda column, **wanted: spark.createDataFrame(list(wanted.items()), f"{column} string, target double")
    targets = {"source": share("source", big=0.5, small=0.5), "lang": share("lang", en=0.7, de=0.3), "topic": share("topic", prose=1.0)}
    found = mixing.calibrate_mixture(table(spark, rows), targets).toPandas()
    weight = found["tokens"] * found["probability"]
    for column, value, wanted in (("source", "small", 0.5), ("lang", "en", 0.7)):
        assert abs(weight[found[column] == value].sum() / weight.sum() - wanted) < 0.002
        assert abs(found[found["sampled"] & (found[column] == value)]["tokens"].sum() / found[found["sampled"]]["tokens"].sum() - wanted) < 0.06
    sampled = {r["doc_id"] for r in mixing.sample_mixture(table(spark, rows), targets).collect()}
    assert sampled == set(found[found["sampled"]]["doc_id"])


def test_a_tiny_cell_leaves_the_sample_its_size(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, 20), rng.choice(["en", "de"]), "big" if i % 4 else "small") for i in range(2000)]
    found = mixing.calibrate_mixture(table(spark, rows + [(9000, prose(rng, 5), "is", "new")])).toPandas().set_index("doc_id")
    assert found["probability"][9000] == 1
    assert (found["tokens"] * found["probability"]).sum() / found["tokens"].sum() == pytest.approx(mixing.SAMPLE_SHARE, abs=0.002)


def test_tokens_add_up_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    with open(path, "rb") as file:
        ranks = file.read()
    texts = ["one line\nand another é 漢字\n\nend", "x", "漢" * 50]
    for text in texts:
        starts, ends = tokens.token_spans(text, ranks)
        for rule in tokens.RULES:
            for bounds in (tokens.line_bounds(text), np.arange(len(text) + 1)):
                assert tokens.attribute(starts, ends, bounds, rule).sum() == pytest.approx(len(starts))
    starts, ends = np.array([0, 3]), np.array([3, 7])
    bounds = np.array([0, 4, 7])
    assert [list(tokens.attribute(starts, ends, bounds, r)) for r in tokens.RULES] == [[2, 0], [1, 1], [1.25, 0.75]]
    found = tokens.attribute_tokens(table(spark, [(1, texts[0], None, None), (2, None, None, None)]), path).collect()
    assert [(r["doc_id"], r["start"], r["end"]) for r in found] == [(1, 0, 9), (1, 9, 26), (1, 26, 27), (1, 27, 30), (2, 0, 0)]


def test_fingerprints_follow_the_next_document(spark):
    rng = random.Random(6)
    texts = {i: prose(rng, rng.randint(0, 200)) for i in range(60)}
    docs = table(spark, [(i, t, "en", "a") for i, t in texts.items()]).repartition(5)
    found = by_id(fingerprints.compare_with_next(docs))
    assert len(found) == 60
    for i, text in texts.items():
        after, cut = texts[(i - 1) % 60], len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        assert len(text) < 200 or found[i]["near_edited"] > found[i]["near_next"]


def test_fingerprint_depends_on_order():
    rng = random.Random(7)
    a, b = prose(rng, 300), prose(rng, 300)
    same, moved = fingerprints.order_min_hash(f"{a} {b}"), fingerprints.order_min_hash(f"{b} {a}")
    assert (fingerprints.order_min_hash(f"{a} {b}") == same).all()
    assert 0.2 < fingerprints.likeness(same, moved) < 0.8


def test_license_wording(spark):
    rows = [(1, "x Licensed under the Apache License, Version 2.0.", None, None), (2, "This work is licensed under CC BY-NC 4.0, all rights reserved", None, None),
            (3, "Licensed under the Apache rules", None, None), (4, None, None, None), (5, "all rights. ALL RIGHTS reserved cc", None, None),
            (6, "by General public license", None, None)]
    found = by_id(licenses.scan_licenses(table(spark, rows)))
    assert found[1]["labels"] == "apache-2.0" and found[1]["n_base"] == 0 and found[1]["score"] == 1
    assert found[2]["labels"] == "cc-by,cc-by-nc,reserved" and (found[2]["first_word"], found[2]["last_word"], found[2]["n_base"]) == (5, 10, 2)
    assert found[3]["labels"] == found[4]["labels"] == "" and found[4]["n_words"] == 0 and found[4]["first_word"] is None
    assert found[5]["base_labels"] == "reserved" and found[6]["base_labels"] == "gpl" and found[6]["n_base"] == 1


def test_forward_sum_covers_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab"]
    model = language.PieceModel(pieces, ["x"], np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.2]]))
    p = dict(zip(pieces, model.probability[:, 0]))

    def total(word):
        return 1.0 if not word else sum(p[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in p)

    words = [b"ab", b"abab", b"b"]
    assert np.exp(model.word_scores(words)[:, 0]) == pytest.approx([total(b" " + w) for w in words])
    # Expected pieces of a word cover its bytes exactly.
    expected = model.expected_counts([b"abab"], np.ones((1, 1)))[:, 0]
    assert sum(e * len(q) for e, q in zip(expected, pieces)) == pytest.approx(5)


def test_languages_held_out(spark, sf01_dir):
    found = language.predicted_languages(spark, sf01_dir).alias("p").join(spark.read.parquet(f"{sf01_dir}/documents.parquet").alias("d"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_target_texts_score_higher(spark):
    rng = random.Random(8)
    other = lambda: " ".join(f"z{w}" if rng.random() < 0.5 else w for w in prose(rng, 80).split())
    rows = [(i, prose(rng, 80) if i % 2 else other(), bool(i % 2)) for i in range(300)] + [(900, prose(rng, 80), None), (901, other(), None), (902, None, None)]
    found = by_id(language_models.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean")))
    assert found[900]["difference"] > found[901]["difference"] and found[902]["difference"] == 0


def test_targets_may_be_named_by_id(spark):
    # Made-up texts; ids repeat, are null, or name no text.
    rng = random.Random(12)
    rows = [(i // 2 if i % 9 else None, prose(rng, 30), i % 4 < 2 and i % 9 > 0) for i in range(120)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    named = spark.createDataFrame([(i,) for i in {r[0] for r in rows if r[2]}] + [(None,), (500,)], "doc_id long")
    losses = lambda found: sorted((r["doc_id"] or -1, round(r["target_loss"], 9), round(r["background_loss"], 9)) for r in found.collect())
    by_id = language_models.cross_entropy_difference(marked.withColumn("target", F.lit(None).cast("boolean")), 2000, named)
    assert losses(by_id) == losses(language_models.cross_entropy_difference(marked, 2000))


def test_losses_count_every_distinct_ngram(spark):
    # Made-up words, more of them distinct than any small table has room for.
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(400_000)}" if rng.random() < 0.5 else f"c{rng.randrange(50)}" for _ in range(2000)), i % 3 == 0) for i in range(200)]
    counts, sizes = {True: Counter(), False: Counter()}, Counter()
    for _, text, target in rows:
        words = text.split()
        sizes[target] += len(words)
        for before, word in zip(["", *words], words):
            counts[target].update([word, (before,), (before, word)])
    vocabulary = len({k for c in counts.values() for k in c if isinstance(k, str)})

    def loss(text, side, own):
        scale, total, words = min(sizes.values()) / sizes[side], 0.0, text.split()
        for before, word in zip(["", *words], words):
            single, seen, paired = ((counts[side][k] - own) * scale if counts[side][k] else 0.0 for k in (word, (before,), (before, word)))
            alone = (single + 0.5) / ((sizes[side] - 1) * scale + 0.5 * vocabulary)
            trust = 0.7 * seen / (seen + 1)
            total -= math.log(trust * (min(paired / seen, 1) if seen else 0) + (1 - trust) * alone)
        return total / len(words)

    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    for block_bytes in (1 << 30, 300_000):
        found = by_id(language_models.cross_entropy_difference(docs, block_bytes))
        assert len(found) == len(rows)
        for i, text, target in rows[:20]:
            assert found[i]["target_loss"] == pytest.approx(loss(text, True, target), abs=1e-6)
            assert found[i]["background_loss"] == pytest.approx(loss(text, False, not target), abs=1e-6)


def test_odd_rows_and_empty_tables(spark, odd_rows):
    items = spark.createDataFrame([(1, "ba ki lo")], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    pieces = language.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    model = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    per_row = {
        "classes": near_duplicates.near_duplicate_classes,
        "secrets": lambda d: secrets.scan_secrets(d, F.col("doc_id"), F.col("source")),
        "masked": lambda d: secrets.mask_secrets(d, F.col("doc_id"), F.col("source")),
        "toxicity": lambda d: toxicity.score_toxicity(d, model),
        "mixture": mixing.calibrate_mixture,
        "fingerprints": fingerprints.compare_with_next,
        "licenses": licenses.scan_licenses,
        "languages": lambda d: language.identify(d, language.train(d, pieces)),
        "losses": lambda d: language_models.cross_entropy_difference(d.withColumn("target", F.col("lang") == "en")),
    }
    for name, run in per_row.items():
        for rows in (odd_rows, []):
            assert len(run(table(spark, rows)).collect()) == len(rows), name
    assert len(near_duplicates.drop_near_duplicates(table(spark, odd_rows)).collect()) == 4
    for rows in (odd_rows, []):
        assert tokens.attribute_tokens(table(spark, rows), path).select("doc_id").distinct().count() == len({r[0] for r in rows})
        assert decontamination.drop_leaking(table(spark, rows), items).count() <= len(rows)


def test_edits_are_linked_through_their_original(spark):
    # Invented words. Each edit is 0.86 similar to the original but only 0.74 to the other edits.
    original = [f"w{i}" for i in range(400)]
    texts = [original]
    for n in range(300):
        edit = list(original)
        for at in random.Random(n).sample(range(5, 395, 6), 6):
            edit[at] = f"e{n}x{at}"
        texts.append(edit)
    rows = [(7000 - n, " ".join(words)) for n, words in enumerate(texts)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in classes} == {(doc_id, 6700) for doc_id, _ in rows}


def test_a_chain_of_edits_is_one_class(spark):
    # Neighbours share at least 0.8 of their five-word runs, texts further apart do not.
    chain = [" ".join(f"new{w}" if w < 4 * i else f"old{w}" for w in range(120)) for i in range(30)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"))
    assert {r["class_id"] for r in classes.collect()} == {0}


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    # Invented words. Each pair shares 0.82 of its distinct five-word runs; one text repeats a tenth of them 100 times.
    rows = []
    for n in range(100):
        words = [f"p{n}w{i}" for i in range(400)]
        edited = [f"e{w}" if i % 50 == 10 and i < 350 else w for i, w in enumerate(words)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(edited + edited[360:] * 100))]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in classes} == {(i, i // 2 * 2) for i, _ in rows}


def test_fine_signatures_of_short_texts_are_alike():
    # Invented words; each pair shares four of five runs.
    texts = [" ".join(f"p{n}w{i}" for i in range(size)) for n in range(1000) for size in (8, 9)]
    batch = pa.RecordBatch.from_pydict({"content": [t.encode() for t in texts], "text": texts})
    marks = np.concatenate([np.stack([b[m].to_numpy() for m in near_duplicates.MARKS], axis=1) for b in near_duplicates._fine_signatures(iter([batch]))])
    differs = (marks[::2] ^ marks[1::2]).view(np.uint64)
    half = differs.shape[1] // 2
    differing = np.bitwise_count(differs[:, :half] | differs[:, half:]).sum(axis=1)
    assert (differing <= near_duplicates.REGISTERS - near_duplicates.ALIKE_REGISTERS).mean() > 0.99


def test_sources_of_poor_text_score_worse(spark, tmp_path):
    # Made-up sources: one of plain and one of garbled text, partly labelled.
    rng = random.Random(13)
    rows = [(i, prose(rng, 60) if i % 2 else " ".join(f"q{w}" for w in prose(rng, 60).split()), "plain" if i % 2 else None) for i in range(200)]
    spark.createDataFrame(rows + [(900, None, "empty")], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(80)] + [(90, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["source"]: r for r in language_models.quality_by_source(spark, str(tmp_path)).collect()}
    assert tuple(found[None])[1:4] == (100, 40, 1.0) and tuple(found["plain"])[1:4] == (100, 40, 0.0) and tuple(found["empty"])[1:] == (1, 0, None, None)
    assert found[None]["mean_difference"] > found["plain"]["mean_difference"]
