"""Log-probabilities of texts under a subword lattice model.

A word is a path through the lattice of its pieces; its spelling probability
is the sum over all segmentations, found by a forward recursion.  The piece
weights start from the scores of an existing vocabulary and are fitted once to
the training words.  Words seen in training are one more arc, from start to
end, weighted by how often they were seen:

    P(word)        = (count + types * spelling) / (tokens + types)
    P(word | kind) = (count in kind + types in kind * P(word)) / (tokens in kind + types in kind)

The kind of a text is its commonest character beyond ASCII, which tells most
languages apart.  It is part of the text, so it has a probability too: its share
of the training texts, with a little left for every kind not seen there.  Within a text, words that came before are likelier to come
again: the k-th time a word of probability p comes, as the i-th token, it has
probability (k - 1 + B * p) / (i - 1 + B).  A text's score is the sum of the
base-10 logarithms over its kind, its words and its end.

Frequent words are scored where the text is read, from a table whose size is
bounded by how frequent they are; the others are joined with the word table.

Defined cases: a null text counts as empty; an empty text is its end token;
rows without an id are scored and count as training; repeated rows count each
time; without training texts every word has its spelling probability only.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import fold, whole_text, words
from trackscope.llm.pieces import SPACE, PieceVocabulary, read_piece_model
from trackscope.llm.staging import stage

BURST = 3000
END = b""  # stands for the end of a text among the words, and is spelled as the empty word
# A word is frequent in a kind from this share of all training tokens on, so
# there are at most 500,000 of them, whatever the corpus.
FREQUENT_SHARE = 1 / 500_000
COUNTED_WORDS = 300_000
WRITTEN_WORDS = 100_000
UNKNOWN_CHARACTER = 1e-9
RESCALE_EVERY = 24

POSSIBLE_KINDS = 0x110000 - 0x800 - 0x80 + 1  # characters beyond ASCII, or none

BEYOND_ASCII = re.compile(r"[^\x00-\x7f]")


def text_kind(text: str) -> str:
    """The commonest character beyond ASCII, or nothing where such are rare."""
    found = Counter(BEYOND_ASCII.findall(text))
    if not found:
        return ""
    character, times = max(found.items(), key=lambda x: (x[1], x[0]))
    return character if times * 1000 >= len(text) else ""


def log_kind_shares(texts: dict[str, int]) -> dict[str, float]:
    """Natural logarithm of each kind's probability, from its number of training texts."""
    kinds = sum(n > 0 for n in texts.values()) + 1
    total = sum(texts.values()) + kinds
    return {kind: math.log((n + kinds / POSSIBLE_KINDS) / total) for kind, n in texts.items()}


class Lattice:
    """Spelling probabilities of words over weighted pieces."""

    def __init__(self, vocabulary: PieceVocabulary, weights: dict[str, float]):
        self.longest = max(map(len, weights))
        self.automaton = vocabulary.matcher({p: (len(p), w) for p, w in weights.items()})
        # A word ends where the next piece begins with a space.
        self.stop = sum(w for p, w in weights.items() if p.startswith(SPACE))

    def log_probability(self, word: str) -> float:
        """The logarithm of the sum over all segmentations of the word."""
        text = SPACE + word
        sums, scale, done = [1.0] + [0.0] * len(text), 0.0, 0
        for last, (length, weight) in self.automaton.iter(text):
            while done < last:
                done += 1
                scale += self._close(sums, done)
            sums[last + 1] += sums[last + 1 - length] * weight
        while done < len(text):
            done += 1
            scale += self._close(sums, done)
        return math.log(sums[-1]) + scale + math.log(self.stop)

    def _close(self, sums: list[float], end: int) -> float:
        """Finish a position; now and then scale the sums still needed, against underflow."""
        sums[end] += sums[end - 1] * UNKNOWN_CHARACTER
        if end % RESCALE_EVERY:
            return 0.0
        first, factor = max(0, end - self.longest), 1 / sums[end]
        for i in range(first, end + 1):
            sums[i] *= factor
        return -math.log(factor)

    def add_expected(self, word: str, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in the word, over all its segmentations."""
        text = SPACE + word
        arcs = [(last + 1 - length, last + 1, weight)
                for last, (length, weight) in self.automaton.iter(text)]
        ahead, behind = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
        for start, end, weight in arcs:
            ahead[end] += ahead[start] * weight
        if ahead[-1] <= 1e-280:  # no segmentation, or too long a word to learn from
            return
        for start, end, weight in reversed(arcs):
            behind[start] += behind[end] * weight
        for start, end, weight in arcs:
            expected = ahead[start] * weight * behind[end] / ahead[-1]
            if expected > 1e-6:
                counts[text[start:end]] += expected


def first_weights(vocabulary: PieceVocabulary) -> dict[str, float]:
    """Piece weights from the vocabulary's own scores, by Zipf's law over their order."""
    order = sorted(vocabulary.text, key=lambda p: -vocabulary.scores[vocabulary.text[p]])
    return _shares({p: 1 / (i + 10) for i, p in enumerate(order)})


def _shares(weights: dict[str, float]) -> dict[str, float]:
    total = sum(weights.values())
    return {p: w / total for p, w in weights.items()}


def count_words(texts: DataFrame) -> DataFrame:
    """(kind, word, own): how often training texts of each kind hold each word of any text.

    ``texts`` has (text, held_out).  Each task counts before anything moves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                     pa.array(list(found.values()), pa.int64())], ["kind", "word", "own"])
            counts.clear()

        for batch in batches:
            for i, (text, held_out) in enumerate(zip(batch.column(0), batch.column(1).to_pylist())):
                if i % 64 == 0 and sum(map(len, counts.values())) > COUNTED_WORDS:
                    yield from flush()
                text = text.as_py()
                found = words(text)
                own = counts[text_kind(text)]
                if held_out:
                    own.update(dict.fromkeys(found, 0))
                    own[END] += 0
                else:
                    own.update(found)
                    own[END] += 1
        yield from flush()

    counted = texts.select("text", "held_out").mapInArrow(run, "kind string, word binary, own long")
    return counted.groupBy("kind", "word").agg(F.sum("own").alias("own"))


def fit_weights(known: DataFrame, vocabulary: PieceVocabulary) -> dict[str, float]:
    """Piece weights fitted to the distinct training words; one number per piece comes back."""
    lattice_parts = vocabulary, first_weights(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(*lattice_parts), defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                lattice.add_expected(word.decode("utf-8", "replace"), counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())],
            ["piece", "expected"])

    found = dict(known.mapInArrow(run, "piece string, expected double")
                 .groupBy("piece").agg(F.sum("expected")).collect())
    return _shares({p: found.get(p, 0.0) + 0.1 for p in vocabulary.text})


def word_table(texts: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """(kind, word, log_p, total, own, tokens, types): each word's log-probability and training counts.

    Probabilities stay logarithms throughout: a long unseen word's is far below any double.
    """
    by_kind = stage(count_words(texts), "kind_words")
    totals = stage(by_kind.groupBy("word").agg(F.sum("own").alias("total")), "word_totals")
    spelled_words = totals.where(F.col("word") != END)
    lattice_parts = vocabulary, fit_weights(spelled_words.where("total > 0").select("word"), vocabulary)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*lattice_parts)
        for batch in batches:
            spelling = [lattice.log_probability(w.decode("utf-8", "replace"))
                        for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelling, pa.float64())],
                                             ["word", "total", "spelling"])

    spelled = totals.mapInArrow(spell, "word binary, total long, spelling double")
    sizes = totals.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("tokens"),
                       F.count_if(F.col("total") > 0).alias("types")).first()
    kinds = by_kind.groupBy("kind").agg(F.sum("own").alias("kind_tokens"),
                                        F.count_if(F.col("own") > 0).alias("kind_types"))
    tokens, types = F.lit(sizes["tokens"]), F.lit(sizes["types"])
    # One type more than counted, so that without training texts spelling still counts.
    anywhere = log_share(F.col("total"), types + 1, F.col("spelling"), tokens)
    here = log_share(F.col("own"), F.col("kind_types") + 1, anywhere, F.col("kind_tokens"))
    return stage(by_kind.join(spelled, "word").join(F.broadcast(kinds), "kind")
                 .select("kind", "word", here.alias("log_p"), "total", "own",
                         tokens.alias("tokens"), types.alias("types")), "word_table")


def log_share(count: Column, types: Column, log_p: Column, tokens: Column) -> Column:
    """Natural logarithm of (count + types * p) / (tokens + types), however small p is."""
    above = F.when(count > 0, F.ln(count + types * F.exp(log_p))).otherwise(F.ln(types) + log_p)
    return above - F.ln(tokens + types)


def repeated(log_p: float, times: int) -> float:
    """Natural logarithm of the numerators of a word's ``times`` appearances in one text."""
    log_a = math.log(BURST) + log_p
    if times == 1:
        return log_a
    a = math.exp(log_a)
    if a < 1e-9:  # (times - 1)! to all the digits there are
        return log_a + math.lgamma(times)
    return math.lgamma(a + times) - math.lgamma(a)


SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
          "rare array<struct<word: binary, times: long>>, kind string")


def score_texts(docs: DataFrame, vocabulary: PieceVocabulary, held_out: Column,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text under a model of those not held out.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (a word-count
    model with one added to each count) and ``score``, both base-10 logarithms.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        whole_text(text_column).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    table = word_table(texts, vocabulary)
    sizes = table.select("tokens", "types").first()
    tokens, types = sizes or (0, 0)
    frequent: dict[str, dict] = defaultdict(dict)
    texts_of_kind: dict[str, int] = {}
    often = table.where((F.col("own") >= tokens * FREQUENT_SHARE) & (F.col("own") > 0)
                        | (F.col("word") == END))
    for column in often.select("kind", "word", "log_p", "total", "own").toArrow().to_batches():
        for kind, word, log_p, total, own in zip(*(c.to_pylist() for c in column.columns)):
            frequent[kind][word] = log_p, total
            if word == END:
                texts_of_kind[kind] = own
    shared = docs.sparkSession.sparkContext.broadcast((dict(frequent), log_kind_shares(texts_of_kind)))
    base_below = tokens + types + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, log_kind = shared.value
        once = {kind: {w: (repeated(log_p, 1), math.log10((total + 1) / base_below), total > 0, log_p)
                       for w, (log_p, total) in found.items()} for kind, found in frequent.items()}
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "kind"]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        rows, rare, times_rare, ends = [], [], [], [0]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * 7
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times_rare, pa.int64())],
                                               ["word", "times"])
            made = pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs), pa.array(columns[6], pa.string())],
                names)
            for held in (rows, rare, times_rare):
                held.clear()
            ends[1:] = []
            return made

        for batch in batches:
            for doc, text, held in zip(batch.column(0).to_pylist(), batch.column(1),
                                       batch.column(2).to_pylist()):
                text = text.as_py()
                kind, found = text_kind(text), Counter(words(text))
                n, known, base, score = sum(found.values()) + 1, 0, 0.0, log_kind[kind]
                found[END] = 1
                frequent_words = once[kind]
                for word, times in found.items():
                    seen = frequent_words.get(word)
                    if seen is None:
                        rare.append(word)
                        times_rare.append(times)
                        continue
                    first, plain, is_known, log_p = seen
                    score += first if times == 1 else repeated(log_p, times)
                    base += times * plain
                    known += times * is_known
                score -= math.lgamma(BURST + n) - math.lgamma(BURST)
                rows.append((doc, held, n, known, base, score, kind))
                ends.append(len(rare))
                if len(rare) >= WRITTEN_WORDS:
                    yield flush()
        yield flush()

    read = stage(texts.select("doc_id", "text", "held_out").mapInArrow(run, SCORED)
                 .withColumn("row", F.monotonically_increasing_id()), "texts_scored")
    # (a)(a + 1)...(a + times - 1), as a sum of logarithms.
    log_a, times = F.col("log_p") + math.log(BURST), F.col("times")
    again = F.when(times > 1, F.aggregate(F.sequence(F.lit(1).cast("long"), times - 1), F.lit(0.0),
                                          lambda total, i: total + F.ln(F.exp(log_a) + i))).otherwise(0.0)
    rare = (read.select("row", "kind", F.inline("rare"))
            .join(table, ["kind", "word"])
            .groupBy("row").agg(
                F.sum(log_a + again).alias("rare_score"),
                F.sum(times * F.log10((F.col("total") + 1) / base_below)).alias("rare_base"),
                F.sum(F.when(F.col("total") > 0, times).otherwise(0)).alias("rare_known")))
    zero = F.lit(0.0)
    return (read.drop("rare").join(rare, "row", "left")
            .select(F.col("doc_id").alias(id_column), "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
                    ((F.col("score") + F.coalesce("rare_score", zero)) / math.log(10)).alias("score")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder, learning from six folds of seven."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"),
                       PieceVocabulary(read_piece_model()), fold("doc_id", 7) == 2)
