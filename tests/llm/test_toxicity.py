"""Toxicity scores on invented prose with invented insults."""

from __future__ import annotations

import random

import numpy as np

from trackscope.llm import toxicity

DOCS = "doc_id long, text string, label string, score string"


def invented_texts(n: int) -> list[tuple]:
    rng = random.Random(8)
    stock = ["".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(300)]
    insults = ["zugblob", "Wurkel", "flimpig"]
    rows = []
    for i in range(n):
        words = rng.choices(stock, k=rng.choice([8, 30, 200]))
        for _ in range(3 if i % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), "clash", "clash"))
    return rows


def test_scores_tell_insults_from_prose(spark):
    rows = [*invented_texts(800), (9000, None, "", ""), (9001, "", "", ""), (9002, "wurkel " * 60_000, "", "")]
    docs = spark.createDataFrame([*rows, rows[0]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(None, 1), (3, None), (5, 7), (77_777, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(500, 800))
    assert right >= 285 and all(0 <= s <= 1 for s in found.values())
    assert found[9000] == found[9001] < 0.5 < found[9002]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_without_both_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame(invented_texts(5), DOCS)
    for label, score in ((None, 0), (0, 0), (1, 1)):
        labels = spark.createDataFrame([(1, label)], "doc_id long, toxic int")
        scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()]
        assert np.allclose(scores, score)


def test_bins_of_a_long_text_do_not_depend_on_its_parts(monkeypatch):
    text = " ".join(t for _, t, *_ in invented_texts(50))
    whole = np.unique(np.concatenate(list(toxicity.bins(text))))
    monkeypatch.setattr(toxicity, "PART", 1000)
    assert np.array_equal(whole, np.unique(np.concatenate(list(toxicity.bins(text)))))
