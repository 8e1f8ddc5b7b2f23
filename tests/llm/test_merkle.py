"""The manifest against a plain recursive tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from trackscope.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string, row int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def top(nodes: list[str], i: int) -> tuple[str, str]:
    """The top of a tree and the siblings met on the way up from node i."""
    siblings = ""
    while len(nodes) > 1:
        run = i - i % 8
        siblings += "".join(nodes[run:i] + nodes[i + 1:run + 8])
        nodes, i = [digest(*nodes[j:j + 8]) for j in range(0, len(nodes), 8)], i // 8
    return nodes[0], siblings


def some_rows(sizes: dict) -> list[tuple]:
    rows = [(100 * i + n, "" if i % 5 == 0 else f"Text é {i}", lang, None if i % 3 else "s", i, "x", "y", 1)
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    return rows[::2] + rows[1::2]


@pytest.mark.parametrize("sizes", [
    {"en": 700, None: 9, "": 1, "=": 8, "é": 65}, {"en": 1}, {f"l{i}": 1 + i % 2 for i in range(20)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = some_rows(sizes)
    now = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.manifest(spark.createDataFrame(rows, DOCS), now={"text": now}).collect()
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(r) for r in sorted(r for r in rows if r[2] == lang)] for lang in langs}
    subroots = [top(leaves[lang], 0)[0] for lang in langs]
    want = {}
    for r in rows:
        own, place = leaves[r[2]], langs.index(r[2])
        at = own.index(leaf(r))
        (subroot, low), (root, high) = top(own, at), top(subroots, place)
        changed = r[:1] + ((r[1].lower(),) if r[0] % 3 == 0 else r[1:2]) + r[2:]
        tops = list(subroots)
        tops[place] = top(own[:at] + [leaf(changed)] + own[at + 1:], 0)[0]
        folded = top(tops, 0)[0]
        want[r[0]] = (r[0], leaf(r), subroot, root, digest(low + high), folded, folded == root)
    assert {r.doc_id: tuple(r) for r in found} == want and len(found) == len(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "a", "en", "s", 1, "", "", 0), (2 ** 60 + 1, "a", "en", "s", 1, "", "", 0)] * 2
    found = merkle.manifest(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(r.verified and r.root == found[0].root for r in found)
    assert merkle.manifest(spark.createDataFrame([], DOCS)).count() == 0
