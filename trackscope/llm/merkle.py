"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  Within a group, such as a language, leaves ascend by id, and
every eight consecutive nodes become their parent until one is left, the group's
subroot.  Subroots in group order form a tree of the same kind, whose top is the
dataset's root.  Digests are SHA-256 in hexadecimal.

A parent keeps copies of its running hash state, one before each child.  A changed
child is folded in by resuming the state before it: only the new digest and the
siblings to its right are hashed again.

Trees are built in blocks of 512 consecutive nodes, whatever the size of a group.
One pass after the other turns blocks into their top nodes, up to the root; then
every block is handed the siblings above it.  A task holds one block at a time.

Defined cases: a null field is written as ``-``; rows without a group form one of
their own, which comes first; rows without an id come first in their group; rows
that repeat an id are leaves of their own, ordered by digest; no rows, no root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackscope.llm.columns import ascii_lower, fold, shuffle_width
from trackscope.llm.staging import stage

WIDTH = 8
BLOCK_LEVELS = 3
BLOCK = WIDTH ** BLOCK_LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# What a block needs to know of the nodes above it: the siblings to its left and
# right, level by level, and the two roots.
ABOVE = "above array<struct<left:string,right:string>>, subroot string, root string"


@dataclass
class Parent:
    """Consecutive nodes, and the states of their parent's hash before each of them."""

    children: list[str]
    before: list = field(default_factory=list)
    digest: str = ""

    def __post_init__(self):
        state = hashlib.sha256()
        for child in self.children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])


class Block:
    """Up to 512 consecutive nodes of a tree with the levels above them."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes.sort_values("place")
        self.height = int(nodes["height"].iloc[0])
        self.levels: list[list[Parent]] = []
        digests = self.nodes["digest"].tolist()
        for _ in range(min(self.height, BLOCK_LEVELS)):
            self.levels.append([Parent(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
            digests = [parent.digest for parent in self.levels[-1]]
        self.top = digests[0]

    def way_up(self, i: int) -> list[tuple[Parent, int]]:
        """The parents of node ``i`` inside the block, each with the slot it is reached from."""
        return [(parents[i // WIDTH ** (n + 1)], i // WIDTH ** n % WIDTH)
                for n, parents in enumerate(self.levels)]


def resumed(digest: str, steps: list[tuple]) -> str:
    """The top digest once a node is ``digest``, from (state before it, siblings to its right)."""
    for before, right in steps:
        state = before.copy()
        state.update(digest.encode() + right)
        digest = state.hexdigest()
    return digest


def row_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes so that none runs into the next."""
    texts = [f.cast("string") for f in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame) -> DataFrame:
    """Add each row's place, from 0, in its tree, and the tree's height.

    Rows (tree, id, digest, ...) are sorted over all partitions; a place is the
    row's number in its partition plus what comes before, which is added up per
    partition and tree.  ``row`` only spreads rows that are alike.
    """
    order = ["tree", "id", "digest", "row"]
    number = F.monotonically_increasing_id()  # partition and row number in 31 and 33 bits
    ranged = stage(rows.repartitionByRange(shuffle_width(rows), *order).sortWithinPartitions(*order)
                   .withColumn("part", F.shiftright(number, 33))
                   .withColumn("at", number.bitwiseAND((1 << 33) - 1)), "merkle_order")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    leaves = F.sum("n").over(whole)
    starts = counts.select(
        "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("start"),
        F.when(leaves > 1, F.ceil(F.length(F.bin(leaves - 1)) / 3)).otherwise(0).cast("int").alias("height"))
    return (ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("start"))
            .drop("part", "at", "row", "start"))


def by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The written nodes of all trees, from the leaves up to one top node a tree."""

    def top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        block = Block(nodes)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [block.top],
                             "height": [block.height - len(block.levels)]})

    found = [leaves]
    while not found[-1].where("height > 0").isEmpty():
        nodes = found[-1].select("tree", "place", "digest", "height")
        found.append(stage(by_block(nodes).applyInPandas(
            top, "tree string, place long, digest string, height int"), "merkle_nodes"))
    return found


def hand_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """What is above each of the lowest blocks, from what is above each tree's top (tree, place)."""

    def spread(key: tuple, nodes: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block, over = Block(nodes), over.iloc[0]
        ways = [[dict(zip(("left", "right"), parent.siblings(slot))) for parent, slot in block.way_up(i)]
                + list(over["above"]) for i in range(len(nodes))]
        return pd.DataFrame({"tree": key[0], "place": block.nodes["place"], "above": ways,
                             "subroot": over["subroot"], "root": over["root"]})

    for nodes in reversed(levels):
        nodes = nodes.select("tree", "place", "digest", "height")
        above = by_block(nodes).cogroup(above.groupBy("tree", "place")).applyInPandas(
            spread, f"tree string, place long, {ABOVE}")
    return above


def fold_changes(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Each leaf's proof, and the root that follows once its digest is ``changed``."""

    def run(key: tuple, nodes: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        block, over = Block(nodes), over.iloc[0]
        higher = [(hashlib.sha256(s["left"].encode()), s["right"].encode()) for s in over["above"]]
        rest = "".join(s["left"] + s["right"] for s in over["above"])
        proofs, roots = [], []
        for i, changed in enumerate(block.nodes["changed"]):
            steps, siblings = [], []
            for parent, slot in block.way_up(i):
                siblings += parent.siblings(slot)
                steps.append((parent.before[slot], siblings[-1].encode()))
            proofs.append(hashlib.sha256("".join([*siblings, rest]).encode()).hexdigest())
            roots.append(resumed(changed, steps + higher))
        return pd.DataFrame({"id": block.nodes["id"], "leaf": block.nodes["digest"], "subroot": over["subroot"],
                             "root": over["root"], "proof_sha256": proofs, "folded_root": roots})

    # As text, since pandas would turn whole numbers with a null among them into fractions.
    named = leaves.withColumn("id", F.col("id").cast("string"))
    return by_block(named).cogroup(above.groupBy("tree", "place")).applyInPandas(
        run, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def manifest(docs: DataFrame, fields: list[str] | None = None, id_column: str = "doc_id",
             group_column: str = "lang", now: dict[str, Column] | None = None) -> DataFrame:
    """Every row's leaf, subroot, root and proof, and whether it still is what it was.

    ``now`` names fields that have changed since, with their present values.  The
    root that follows from them is ``folded_root``; a row is verified if that is
    the dataset's root.
    """
    was = {name: F.col(name) for name in fields or FIELDS}
    # A prefix keeps the missing group apart from, and before, all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = stage(docs.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest(was).alias("digest"),
                             row_digest(was | (now or {})).alias("changed"),
                             F.monotonically_increasing_id().alias("row")), "merkle_rows")
    levels = build(stage(in_order(rows), "merkle_leaves"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                                 F.lit(0).alias("row"))
    groups = build(stage(in_order(subroots), "merkle_groups"))
    root = groups[-1].select("tree", "place", F.array().cast("array<struct<left:string,right:string>>")
                             .alias("above"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    named = groups[0].select("place", F.col("id").alias("tree"), F.col("digest").alias("subroot"))
    above = (hand_down(groups[:-1], root).drop("tree", "subroot").join(named, "place")
             .select("tree", F.lit(0).cast("long").alias("place"), "above", "subroot", "root"))
    found = fold_changes(levels[0], stage(hand_down(levels[1:-1], above), "merkle_above"))
    return found.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "leaf", "subroot", "root",
        "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a folder's documents, checked against a copy in which every third text
    has lost its capital letters."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.when(fold("doc_id", 3) == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    return manifest(docs, now={"text": text})
