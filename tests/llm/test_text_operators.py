"""The text operators against plain versions of their rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackscope.llm import (
    exact_dedup,
    lattice_lm,
    near_dedup,
    packing,
    personal_data,
    piece_codec,
    quality,
    topk,
    warc,
)
from trackscope.llm.columns import words
from trackscope.operators.components import connected_components
from trackscope.llm.pieces import PieceVocabulary, read_piece_model

DOCS = "doc_id bigint, text string, kept string, n bigint"  # the last two clash with results


def some_texts(n: int = 40, seed: int = 3) -> list[str | None]:
    """Random prose with copies, near copies, empty, null and long texts."""
    rng = random.Random(seed)
    stock = ["the", "of", "And", "été", "über", "to", "in", "x1", "thing", "ß"]
    stock += ["".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(stock, k=rng.choice([2, 5, 30, 60]))) for _ in range(n)]
    for i in range(n // 2):
        changed = texts[i].split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append("\n".join([" ".join(changed), rng.choice(texts[:n])]) if i % 3 else " ".join(changed))
    return [*texts, texts[7].upper(), texts[7], None, "", "  \n\t ", " ".join(texts[:30])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(some_texts())]
    return spark.createDataFrame([*rows, (None, "no id at all here", "clash", 0), rows[7]], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(docs) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_exact_duplicates_keep_the_largest_id_and_remember(spark, docs, nothing):
    index = exact_dedup.new_index_name()
    found = exact_dedup.add_to_index(docs, index, buckets=4).collect()
    by_text: dict = {}
    for key, text in rows_of(docs):
        by_text.setdefault(b"\0".join([text.encode().lower()]), []).append(key)
    want = {k: max((x for x in g if x is not None), default=None) for g in by_text.values() for k in g}
    assert {r.doc_id: r.keep_id for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    size = spark.table(index).count()
    later = docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    again = exact_dedup.add_to_index(later.where("doc_id is not null"), index, buckets=4)
    assert again.where("kept").count() == 0 and spark.table(index).count() == size
    assert exact_dedup.add_to_index(nothing, exact_dedup.new_index_name(), buckets=2).count() == 0


def test_two_batches_give_the_groups_of_one(docs, nothing):
    found = exact_dedup.add_in_two_batches(docs, exact_dedup.new_index_name()).collect()
    by_text: dict = {}
    for key, text in rows_of(docs):
        lowered = text.encode().lower()
        by_text.setdefault(hashlib.sha256(lowered).hexdigest(), []).append(key)
    assert len(found) == docs.count()
    for r in found:
        own = by_text[r.text_sha256]
        assert r.doc_id in own and r.group_size == len(own)
        assert r.keep_id == max((k for k in own if k is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)
    assert exact_dedup.add_in_two_batches(nothing, exact_dedup.new_index_name()).count() == 0


@pytest.mark.parametrize("part_classes", [1000, 2])
def test_near_duplicate_groups_match_all_pairs(docs, nothing, part_classes):
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    found = {r.id: r for r in near_dedup.find_groups(texts, part_classes).collect()}
    sets = {}
    for key, text in rows_of(docs):
        w = words(text)
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a, b in combinations([k for k in sets if k is not None], 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {k: r.component_id for k, r in found.items()} == group
    assert all(r.n_shingles == len(sets[k]) for k, r in found.items())
    assert near_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("part_classes", [1000, 2])
def test_texts_that_share_an_id_link_their_groups(spark, part_classes):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, b + " more"), (4, c), (5, c), (5, "c " + b), (6, "lone")]
    found = near_dedup.find_groups(spark.createDataFrame(rows, "id long, text string"), part_classes)
    assert sorted((r.id, r.component_id) for r in found.collect()) == \
        [(1, 1), (2, 1), (2, 1), (2, 1), (3, 1), (4, 1), (5, 1), (5, 1), (6, 6)]


def test_dropping_near_duplicates_keeps_columns_and_rows_without_id(docs):
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1
    assert left.count() == left.select("doc_id").distinct().count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3}


def lines_repeating_earlier_ones(docs) -> set[tuple]:
    lines = [(key, i, set(words(line))) for key, text in dict(rows_of(docs)).items() if key is not None
             for i, line in enumerate(text.split("\n"))]
    lines = sorted((x for x in lines if x[2]), key=lambda x: x[:2])
    return {x[:2] for n, x in enumerate(lines) for y in lines[:n]
            if len(x[2] & y[2]) >= 0.8 * len(x[2] | y[2]) - 1e-9}


def test_packing_loses_no_token_and_hardly_pads(docs, nothing):
    from tokenizers import Tokenizer

    content = packing.read_tokenizer()
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = docs.union(docs.sparkSession.createDataFrame(
        [(900, "a <|endoftext|> 日本​  \r\n\r\n it's 123", "", 0), (901, "aé" * 9000, "", 0),
         (902, "a" + " " * 1_000_000 + "b", "", 0)], DOCS)).coalesce(2)
    pieces = packing.pack(odd, content).collect()
    joined: dict = {}
    for p in sorted(pieces, key=lambda p: (p.start, p.sequence_id)):
        joined.setdefault(p.doc_id, []).append(bytes(p.ids))
    for key, text in rows_of(odd):
        if key != 7:  # this row repeats
            ids = reader.encode(text, add_special_tokens=False).ids + [1]
            assert np.frombuffer(b"".join(joined[key]), "<u4").tolist() == ids
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sequences.values())
    assert max(sequences.values()) <= 2048 and padding <= 0.01 * sum(sequences.values())
    assert packing.pack(nothing, content).count() == 0


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["river", "stone", "light", "buy", "now", "cheap"][3 * (i % 2):][:3]) + str(rng.randrange(50))
                      for _ in range(60)) for i in range(600)]
    texts = [" ".join([text] * 50) for text in texts]  # too much for one dictionary at once
    assert sum(map(len, texts)) > quality.CONDENSED_BYTES
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).alias("quality"))
    curve, seen = quality.fit_curve, []
    monkeypatch.setattr(quality, "fit_curve", lambda figures: seen.append(figures.count()) or curve(figures))
    model = quality.fit_quality(rows, labels)
    assert seen == [600]
    scores = {r.doc_id: r.score for r in quality.score_quality(rows, model).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in scores) > 590


def test_quality_scores_tell_junk_from_prose(spark, nothing):
    prose = [t for t in some_texts(300, seed=5) if t and len(t) > 40]
    texts = [(i, t if i % 3 else re.sub(r"\S+", lambda m: m[0].upper() + "!!", t)) for i, t in enumerate(prose)]
    rows = spark.createDataFrame(texts + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(rows, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(rows, model).collect()}
    held_out = [i for i, _ in texts if i >= 200]
    right = sum((found[i] >= 0.7) == (i % 3 > 0) for i in held_out)
    assert right >= 0.9 * len(held_out) and 0 <= found[9999] <= 1
    unlabelled = quality.fit_quality(rows, labels.limit(0))
    assert quality.score_quality(rows, unlabelled).where("score = 1").count() == rows.count()
    elsewhere = quality.fit_quality(rows, labels.withColumn("doc_id", F.col("doc_id") + 100_000))
    assert quality.score_quality(rows, elsewhere).where("score = 1").count() == rows.count()
    assert quality.score_quality(nothing, model).count() == 0


def test_language_model_counts_and_prefers_what_it_has_seen(docs, nothing):
    vocabulary = PieceVocabulary(read_piece_model())
    held_out = F.col("doc_id") % 5 == 0
    found = lattice_lm.score_texts(docs, vocabulary, held_out).collect()
    assert len(found) == docs.count() and all(r.score < 0 and math.isfinite(r.score) for r in found)
    counts, ends = {}, 0
    for key, text in rows_of(docs):
        if key is None or key % 5:
            ends += 1
            for w in words(text):
                counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()) + ends, len(counts) + 1
    texts = dict(rows_of(docs))
    for r in found:
        own = words(texts[r.doc_id])
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in own)
        base += math.log10((ends + 1) / (total + kinds + 1))
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own) + 1, sum(w in counts for w in own) + 1)
    assert lattice_lm.score_texts(nothing, vocabulary, held_out).count() == 0


def test_long_unseen_words_cost_as_much_as_their_spelling(spark):
    # Invented lines without spaces, in characters that the vocabulary lacks.
    texts = {0: "a few words", 5: "\U00013000" * 100, 10: "\U00013000" * 200, 15: "\U00013000" * 400}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for training in (F.lit(True), F.col("doc_id") > 0):  # without training texts, and with one
        found = lattice_lm.score_texts(rows, PieceVocabulary(read_piece_model()), training).collect()
        score = {r.doc_id: r.score for r in found}
        assert score[5] - score[10] == pytest.approx(900, abs=1)
        assert score[10] - score[15] == pytest.approx(1800, abs=1)


def test_probabilities_of_different_texts_sum_to_one_at_most(spark):
    rows = spark.createDataFrame([(i, "éßøñü"[i % 5]) for i in range(250)] + [(250, "日")],
                                 "doc_id long, text string")
    found = lattice_lm.score_texts(rows, PieceVocabulary(read_piece_model()), F.col("doc_id") == 250)
    shares = {r.text: 10 ** r.score for r in found.join(rows, "doc_id").collect()}
    assert len(shares) == 6 and 0.5 < sum(shares.values()) * 5 and sum(shares.values()) <= 1


def test_lattice_sums_over_all_segmentations():
    weights = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.2, "ab": 0.3, "ba": 0.1}
    lattice = lattice_lm.Lattice(PieceVocabulary(read_piece_model()), weights)

    def total(text: str) -> float:
        return sum(w * total(text[len(p):]) for p, w in weights.items() if text.startswith(p)) if text else 1.0

    for word in ("a", "ab", "abba", "abababab" * 3):
        assert lattice.log_probability(word) == pytest.approx(math.log(total("▁" + word) * 0.3), abs=1e-4)
    assert math.isfinite(lattice.log_probability("ab" * 20_000 + "日"))


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    model, rng = read_piece_model(), random.Random(2)
    texts = [t for t in some_texts() if t] + ["", "   a  b ", "日本\n\té\0", "aaaa" * 500]
    texts += ["".join(rng.choices("ab e\n\tßthion.,1", k=rng.randint(1, 30))) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    library = SentencePieceProcessor(model_proto=model)
    encoded = piece_codec.encode_texts(rows, model)
    for r in piece_codec.decode_ids(encoded, model, text_column="back").collect():
        assert list(r.ids) == library.encode(r.text or "") and r.back == (r.text or "")


def test_texts_are_encoded_once_for_all_that_uses_their_ids(spark):
    rows = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    model = read_piece_model()
    both = piece_codec.decode_ids(piece_codec.encode_texts(rows, model), model, text_column="back")
    assert both._jdf.queryExecution().executedPlan().toString().count("encode(") == 1


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_strict_spans_match_plain_patterns(spark):
    # Invented addresses and numbers; the card numbers are public test numbers.
    parts = ["a.b@c.de", "x@y", "a@b.c%d@e.f", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111111111111111",
             "4111-1111-1111-1111", "4111111111111112", "+1 (555) 010-9999", "+12", "é日", "0" * 40, "\n"]
    rng = random.Random(4)
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(200)]
    texts += ["".join(rng.choices(parts, k=4)) for _ in range(100)] + ["7 " * 20_000, "a" * 50_000, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def fits(kind: str, value: str) -> bool:
        number = [int(c) for c in value if c.isdigit() and c.isascii()]
        twice = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(number))]
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 13 <= len(number) <= 19 and sum(twice) % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]

    for r in personal_data.find_personal_data(rows).collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, r.doc.text or "") if fits(k, m[0])]
        assert [tuple(s) for s in r.strict] == want
        assert {tuple(s) for s in r.spans} >= set(want)


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    # A public test number, and one with a wrong check digit.
    text = F.when(F.col("id") % 2 == 0, "card 4111 1111 1111 1111, paid").otherwise("order 4111 1111 1111 1112, sent")
    sizes, with_features = [], personal_data.with_features
    monkeypatch.setattr(personal_data, "with_features", lambda rows: sizes.append(rows.count()) or with_features(rows))
    personal_data.find_personal_data(spark.range(12_000).select(text.alias("text")))
    learned, judged = sizes[:2]
    assert learned + judged == 12_000 and min(learned, judged) > 5000


def test_cards_side_by_side_are_found(spark):
    # Public test numbers, and numbers with a wrong check digit; side by side, two read as one long number.
    good = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 0067", "6011 0000 0000 0004"]
    texts = [f"card {good[i % 4]}, paid" if i % 2 else f"order 1234 5678 9012 34{i % 90 + 10}, sent" for i in range(400)]
    texts += ["cards 4111 1111 1111 1111 5500 0000 0000 0004, paid"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = personal_data.find_personal_data(rows).where("doc.doc_id = 400").first()
    assert not last.strict and [tuple(s) for s in last.spans] == [("card", 6, 25), ("card", 26, 45)]


def test_many_numbers_in_one_text_take_linear_time(spark):
    def seconds(n: int) -> float:
        rows = spark.createDataFrame([(1, "4111111111111111, 1.2.3.4; " * n + "7" * n)], "doc_id long, text string")
        start = time.monotonic()
        (found,) = personal_data.find_personal_data(rows).collect()
        assert len(found.strict) == 2 * n and found.strict[n - 1].start == 27 * (n - 1) + 18
        return time.monotonic() - start

    seconds(1000)
    short = seconds(8000)
    assert seconds(16_000) < 3 * short + 2


def test_columns_of_any_name_survive_redaction(spark):
    rows = spark.createDataFrame([(1, "mail a@b.de", 2, 3, 4, 5)], "doc_id long, text string, row int, strict int, spans int, doc int")
    assert personal_data.redact(rows).collect() == [(1, "mail [EMAIL]", 2, 3, 4, 5)]


def test_redaction_names_the_kind_and_keeps_the_rest(docs, nothing, spark):
    rows = spark.createDataFrame([(1, "é mail a@b.de or 1.2.3.4, bye", "", 0), (2, None, "", 0)], DOCS)
    assert [r.text for r in personal_data.redact(rows).orderBy("doc_id").collect()] == \
        ["é mail [EMAIL] or [IP], bye", None]
    assert personal_data.redact(nothing).count() == 0
    assert personal_data.redact(docs).columns == docs.columns


def test_archives_read_back_whole(spark, scratch_dir):
    rows = [(i, f"http://x/{i}\r\né", t) for i, t in enumerate(some_texts())] + [(None, None, "lone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_warc(pages, f"file://{scratch_dir}/a", roll_bytes=2000)
    found = {r.page_id: r for r in warc.read_warc(spark, f"file://{scratch_dir}/a").collect()}
    holders = {t or "": i for i, _, t in rows}
    assert len(found) == len(rows)
    for i, _, t in rows:
        data, r = (t or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
        holder = holders[t or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if holder == i else ("revisit", holder))
        assert r.payload is None if holder != i else bytes(r.payload) == data
    warc.write_warc(pages.limit(0), f"file://{scratch_dir}/b")
    assert warc.read_warc(spark, f"file://{scratch_dir}/b").count() == 0


def test_equal_pages_give_equal_archives(spark, scratch_dir):
    rows = [(i % 90, f"http://x/{i}", t) for i, t in enumerate(some_texts())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    first, second = (sorted(map(tuple, warc.write_warc(pages, f"file://{scratch_dir}/{name}", roll_bytes=2000).collect()))
                     for name in "ab")
    assert first == second and len(first) > 8


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 16]) for i in range(300)]
    vectors += [(300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 4), (350, [1.0]), (400, [1e30] * 4)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found: dict = {}
    for r in topk.top_k(topk.whole_vectors(rows), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    plain = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors[:300] + vectors[-1:]}
    for q in [i for i in plain if i % 50 == 0]:
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(plain[q], v)))), i)
                        for i, v in plain.items() if i != q)[:5]
        assert sorted(found[q]) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_rows_that_share_an_id_find_each_other(spark):
    rows = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [0.5, 0.0]), (7, [0.75, 0.0]), (8, [0.25, 1.0])]
    found = topk.top_k(topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")),
                       F.col("vec_id") == 50, k=3).collect()
    lists = sorted((r["rank"], r.vec_id, r.score) for r in found)
    one = [(1, 50, 65536), (2, 7, 49152), (3, 50, 32768)]  # of either of the equal rows
    other = [(1, 50, 32768), (2, 50, 32768), (3, 7, 24576)]
    assert lists == sorted(one + one + other)


def test_folds_follow_the_checksum(spark):
    from trackscope.llm.columns import fold

    rows = spark.range(50).select("id", fold("id", 7).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 7 for r in rows)
