"""Group spelling variants: words that are one typing error apart, and the usual form of each.

Neighbours are found on a trie kept as a table of edges.  States of (word, text
left, node, edits) move down it level by level: each step joins them with the
edges that leave their node.  A state without an edit may follow its own letters
or make its one edit; after that it can only follow edges that spell what is left
of the word.  A state that ends on another word after one edit is a neighbour.

* Chains without branches are one edge, so the number of steps follows the
  branches along a word, not its length.
* Near the root a trie is dense, and every edit would survive there.  An edit lies
  in the second half of a word read forwards or backwards, so both directions have
  a trie, and states start in the middle.  Nodes know the letters that follow,
  which drops most edits at once.

Defined cases: a null text has no words; a document without an id counts like any
other; repeated rows count each time; no words, no rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import whole_text
from trackscope.llm.staging import stage

MIN_LETTERS = 5
MIN_COUNT = 3
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on

END = "."  # follows the last letter of a word


def count_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                spell: Callable[[str | None, str], str] | None = None) -> DataFrame:
    """(word, n): runs of Latin letters, A to Z lower-cased, that occur often enough.

    ``spell`` may change a run, given the document's id as text; it sees each
    different run of a document once and must not lengthen it.
    """
    run_of_letters = re.compile(rf"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()),
                                                pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return found

        held: Counter = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # On bytes, lower() knows ASCII only, which is the rule wanted.
                lowered = text.as_py().encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                for word, n in Counter(run_of_letters.findall(lowered)).items():
                    held[spell(doc, word) if spell else word] += n
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    texts = docs.select(F.col(id_column).cast("string"), whole_text(text_column))
    return (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) & (F.char_length("word") >= min_letters)))


def prefixes(readings: DataFrame) -> DataFrame:
    """Every reading's prefixes from just before its middle on, as trie nodes with the next letter."""
    schema = "reading long, at int, node long, next string, starts boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for reading, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                middle = len(text) // 2
                # Forward and backward readings have tries, and so seeds, of their own.
                state = xxhash.xxh64(text[:middle - 1], seed=reading % 2)
                for at in range(middle - 1, len(text) + 1):
                    rows.append((reading, at, state.intdigest() - 2 ** 63,
                                 text[at] if at < len(text) else END, at == middle))
                    state.update(text[at:at + 1])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                [f.split()[0] for f in schema.split(", ")])

    return readings.select("reading", "text").mapInArrow(run, schema)


def build_trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first states of all words, and the edges, of the tries over (id, word)."""
    readings = words.select(F.col("id"), F.posexplode(F.array("word", F.reverse("word"))).alias("way", "text"))
    readings = stage(readings.select("id", (F.col("id") * 2 + F.col("way")).alias("reading"), "text"), "readings")
    found = stage(prefixes(readings), "prefixes")
    # Nodes are where a word branches, ends or starts its search; the rest is inside edges.
    nodes = (found.groupBy("node").agg(F.array_join(F.sort_array(F.collect_set("next")), "").alias("letters"),
                                       F.bool_or("starts").alias("starts"))
             .where(F.col("starts") | (F.char_length("letters") > 1) | (F.col("letters") == END)))
    stops = (found.select("reading", "at", "node").join(nodes.drop("starts"), "node").groupBy("reading")
             .agg(F.sort_array(F.collect_list(F.struct("at", "node", "letters"))).alias("stops")))
    routes = stage(readings.join(stops, "reading"), "routes")

    def edge(stop: Column, i: Column) -> Column:
        before = F.get("stops", i - 1)
        return F.struct(before["node"].alias("node"), stop["node"].alias("child"), stop["letters"].alias("letters"),
                        F.substr("text", before["at"] + 1, stop["at"] - before["at"]).alias("label"),
                        F.when(stop["at"] == F.char_length("text"), F.col("id")).alias("ends"))

    steps = F.filter(F.transform("stops", edge), lambda e: e["node"].isNotNull())
    edges = (routes.select(F.inline(steps)).groupBy("node", "child")
             .agg(*[F.max(c).alias(c) for c in ("letters", "label", "ends")]))
    middle = F.floor(F.char_length("text") / 2).cast("int")
    start = F.filter("stops", lambda s: s["at"] == middle)[0]["node"]
    states = routes.select("id", F.substr("text", middle + 1).alias("left"), start.alias("node"),
                           F.lit(0).alias("edits"), F.lit(None).cast("long").alias("near"))
    return states, stage(edges, "trie_edges")


def next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further down; ``near`` names the word reached after an edit."""
    left, label, n = F.col("left"), F.col("label"), F.char_length("label")
    untouched = F.col("edits") == 0

    def after(used: Column, edits: Column) -> Column:
        return F.struct(F.substr(left, used + 1).alias("left"), edits.alias("edits"))

    # An edit inside the label replaces a letter, or the word has one more or one less there.
    edited = [F.when(untouched & (F.levenshtein(label, F.substr(left, F.lit(1), used), 1) == 1),
                     after(used, F.lit(1))) for used in (n, n + 1, n - 1)]
    same = F.when(left.startswith(label), after(n, F.col("edits")))
    moved = (states.join(edges, "node").where(untouched | left.startswith(label))
             .select("id", "child", "letters", "ends", F.inline(F.array_distinct(F.array_compact(
                 F.array(same, *edited))))))
    following = F.rpad(F.substr("left", F.lit(1), F.lit(1)), 1, END)
    return (moved.where((F.col("edits") == 0) | F.contains("letters", following))
            .select("id", "left", F.col("child").alias("node"), "edits",
                    F.when((F.col("edits") == 1) & (F.col("left") == ""), F.col("ends")).alias("near")))


def neighbours(words: DataFrame) -> DataFrame:
    """(id, near): all pairs of words, from (id, word), that one edit turns into each other."""
    states, edges = build_trie(words)
    found = None
    while found is None or not states.isEmpty():
        reached = stage(next_states(states, edges), "trie_states")
        near = reached.where("near is not null").select("id", "near")
        found = near if found is None else found.union(near)
        states = reached.where("near is null")
    return found.distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where following (id, form) ends; each step doubles how far forms reach."""
    forms = stage(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = forms.join(further, "root", "left")
        if longer.where("next is not null").isEmpty():
            return forms
        forms = stage(longer.select("id", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(counted: DataFrame) -> DataFrame:
    """Each word of (word, n) with its usual form and the last of its forms.

    A word's form is its most frequent neighbour (ties: the first in code-point
    order) if that occurs at least twice as often; ``root`` follows forms to the
    last.
    """
    words = stage(counted.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    others = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("rarity"), "word", "id").alias("other"))
    best = (neighbours(words).join(others, "near").groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
            .select("id", "n_near", F.col("best.word").alias("form"), F.col("best.id").alias("form_id"),
                    (-F.col("best.rarity")).alias("form_n")))
    usual = F.col("form_n") >= 2 * F.col("n")
    known = stage(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(usual, F.col(c)).alias(c) for c in ("form", "form_id", "form_n")]), "word_forms")
    roots = (last_forms(known.where("form_id is not null").select("id", F.col("form_id").alias("form")))
             .join(words.select(F.col("id").alias("root"), F.col("word").alias("last")), "root"))
    return (known.join(roots.select("id", "last"), "id", "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n"))


def drop_a_letter(doc: str | None, word: str) -> str:
    """One word in 97, chosen by checksum, loses a letter, as typing errors do."""
    chance = zlib.crc32(f"{doc or ''}:{word}".encode())
    at = chance % len(word)
    return word if chance % 97 else word[:at] + word[at + 1:]


def variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of a folder's documents, some of which get a typing error first."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return group_variants(count_words(docs, spell=drop_a_letter))
