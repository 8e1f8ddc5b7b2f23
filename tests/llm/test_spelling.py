"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from trackscope.llm import spelling

DOCS = "doc_id long, text string, word string, n string"


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_groups(counts: dict) -> dict:
    near: dict = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}

    def last(w: str) -> str:
        return last(form[w]) if w in form else w

    return {w: (w, form.get(w), last(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def some_words(rng: random.Random) -> dict:
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(150)}
    words |= {f"prefix{''.join(rng.choices('xyz', k=4))}" for _ in range(60)}
    words |= {"a" * n for n in range(5, 12)} | {"ab" * 3000, "ab" * 2999 + "a", "b" + "ab" * 2999 + "b"}
    return {w: rng.choice([3, 4, 6, 9, 20, 50]) for w in sorted(words)}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    counts = some_words(random.Random(6)) | {"steps": 3, "stepso": 6, "stepsou": 12, "stepsout": 24, "stepsouth": 48}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = plain_groups(counts)
    assert {r.word: tuple(r) for r in found} == want and len(found) == len(want)
    assert want["steps"][2] == "stepsouth" and max(w[4] for w in want.values()) > 5


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "House, HOUSE\nhousé ÀÉÎÕÜ àéîõü x" + "-Mouse" * 3, "", ""), (2, "ÀÉÎÕÜ house_mouse", "", ""),
            (None, "ÀÉÎÕÜ " * 2, "", ""), (3, None, "", ""), (3, "", "", "")]
    found = spelling.count_words(spark.createDataFrame(rows, DOCS), min_count=2).collect()
    assert {tuple(r) for r in found} == {("house", 3), ("mouse", 4), ("ÀÉÎÕÜ", 4)}
    lost = spelling.count_words(spark.createDataFrame(rows, DOCS), spell=lambda doc, word: word[1:], min_letters=4).collect()
    assert {tuple(r) for r in lost} == {("ouse", 7), ("ÉÎÕÜ", 4)}
    nothing = spelling.count_words(spark.createDataFrame([], DOCS))
    assert spelling.group_variants(nothing).count() == 0
