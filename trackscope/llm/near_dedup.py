"""Near duplicates by word shingles: fast similarity sketches, banding, exact verification.

A document's set holds its distinct runs of five words.  Two documents are
linked when 100 * intersection >= 75 * union; linked documents form groups and
the smallest id of a group stays.

1. Sketch.  Each round hashes every shingle to one bin of the sketch and keeps
   the least value per bin, later rounds only where a bin is still empty; the
   last rounds place into each bin in turn, so every coordinate is filled.  Two
   sketches agree in each coordinate with the probability of the sets'
   similarity, and the share that agrees concentrates around it.
2. Band.  Four neighbouring coordinates make a band.  At the threshold two
   documents share one of the 32 bands with probability 0.999995.
3. Verify.  Documents sharing a band are compared on their full sets, in tiles of
   bounded size; each tile returns only enough links to connect what it found.

Documents with equal sets are one class from the start, so copies never meet.
A band shared by very many classes is cut into parts: each part is compared with
the first, and then only what is still apart from the band's main group is
compared with all the rest.

Defined cases: documents without words have an empty set and are linked with
nothing; a document without an id is its own, unnamed group and is kept; rows
that repeat an id each get a verdict, and all their texts' links count for that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import shuffle_width, whole_text, words
from trackscope.operators.components import connected_components
from trackscope.llm.staging import stage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
PART_CLASSES = 1000
PART_SHINGLES = 2_000_000
SKETCH_SHINGLES = 1_000_000

FULL = np.uint64(2 ** 64 - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of five words.

    Fewer words make one run of all of them; no words make no run.
    """
    found = words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if len(found) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())] if found else [], np.uint64)
    runs = len(found) - SHINGLE_WORDS + 1
    run = hashes[:runs]
    for i in range(1, SHINGLE_WORDS):
        run = (run ^ (run >> np.uint64(29))) * ODD + hashes[i:i + runs]
    run = np.sort(run)
    return run[np.append(True, run[1:] != run[:-1])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES values per set; an empty set's row stays at the largest value."""
    t = COORDINATES
    out = np.full((len(sets), t), FULL)
    flat = out.reshape(-1)
    owners = np.repeat(np.arange(len(sets)) * t, [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for round_ in range(2 * t):
        placed = mix(values + np.uint64((round_ + 1) * int(ODD) % 2 ** 64))
        bins = (placed & np.uint64(t - 1)).astype(np.int64) if round_ < t else round_ - t
        np.minimum.at(flat, owners + bins, (placed >> np.uint64(16)) | np.uint64(round_ << 48))
        waiting = (out == FULL).any(axis=1)[owners // t]
        owners, values = owners[waiting], values[waiting]
        if not len(values):
            break
    return out


def bands(sketch: np.ndarray) -> np.ndarray:
    """One number per band of each sketch, different for different bands."""
    parts = sketch.reshape(len(sketch), -1, BAND_ROWS)
    key = np.arange(parts.shape[1], dtype=np.uint64)[None, :] * ODD
    for i in range(BAND_ROWS):
        key = mix(key + parts[:, :, i])
    return key.astype(np.int64)


SKETCHED = "id long, version int, n_shingles long, set_hash binary, bands array<long>"


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, a 128-bit hash of its set, and its bands.

    ``docs`` has (id, version, text).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for i, row in zip(filled, bands(sketches([sets[i] for i in filled]))):
                keys[i] = row
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(versions, pa.int32()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                         pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], ["id", "version", "n_shingles", "set_hash", "bands"])

        ids, versions, sets, size = [], [], [], 0
        for batch in batches:
            for key, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          batch.column(2)):
                ids.append(key)
                versions.append(version)
                sets.append(shingles(text.as_py()))
                size += len(sets[-1]) + COORDINATES
                if size >= SKETCH_SHINGLES:
                    yield flush()
                    ids, versions, sets, size = [], [], [], 0
        if ids:
            yield flush()

    return docs.mapInArrow(run, SKETCHED)


def connecting_links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links among the given documents that connect all that are linked, and no more.

    The first set is compared with all.  Only sets not connected with it need
    comparing again, as a link between two connected ones would add nothing.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group = np.arange(len(sets))
    found = []

    def compare(i: int) -> None:
        own = np.zeros(codes.max() + 1, np.int32)
        own[codes[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(own[codes], starts)
        for j in np.flatnonzero(100 * shared >= SIMILAR_PERCENT * (sizes + sizes[i] - shared)):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                found.append((ids[i], ids[j]))

    compare(0)
    for i in np.flatnonzero(group != group[0]):
        if group[i] != group[0]:
            compare(i)
    return found


def verify_tiles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare the documents of each tile on their full sets; returns connecting links.

    ``members`` has (tile, id, version), ``docs`` (id, version, text).  Texts travel
    instead of sets: they are smaller.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, last, held, links = None, None, {}, []

        def close() -> None:
            if len(held) > 1:
                links.extend(connecting_links([doc for doc, _ in held], list(held.values())))

        for batch in batches:
            for key, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).to_pylist()):
                if key != tile:
                    close()
                    tile, last, held = key, None, {}
                if (doc, text) != last:  # rows that repeat id and text come one after another
                    last, own = (doc, text), shingles(text)
                    held[doc, own.tobytes()] = own
        close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    # Always by shuffle: the number of members grows with the corpus.
    texts = members.hint("merge").join(docs, ["id", "version"]).select("tile", "id", "text", "version")
    return (texts.repartition(shuffle_width(docs), "tile").sortWithinPartitions("tile", "id", "version")
            .mapInArrow(run, "a long, b long"))


def find_groups(docs: DataFrame, part_classes: int = PART_CLASSES) -> DataFrame:
    """Each document's number of shingles and group, from ``docs`` with (id, text)."""
    sketched = stage(sketch_documents(docs.select("id", F.hash("text").alias("version"), "text")), "sketches")
    filled = sketched.where("id is not null and set_hash is not null")
    # Where texts share an id, a hash tells them apart; elsewhere it is 0 and takes no room.
    shared_ids = stage(filled.groupBy("id").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("b"))
                       .where("a != b").select("id", F.lit(True).alias("shared")), "shared_ids")
    version = F.when(F.col("shared"), F.col("version")).otherwise(0).alias("version")
    docs = (docs.withColumn("version", F.hash("text")).join(shared_ids, "id", "left")
            .select("id", version, "text"))
    filled = filled.join(shared_ids, "id", "left").select("id", version, "shared", "n_shingles", "set_hash", "bands")
    classes = stage(filled.groupBy("set_hash")
                    .agg(F.min(F.struct("id", "version")).alias("least"), F.first("n_shingles").alias("n_shingles"),
                         F.first("bands").alias("bands"))
                    .select("set_hash", "least.*", "n_shingles", "bands"), "shingle_classes")
    banded = classes.select("id", "version", "n_shingles", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("least"),
                                         F.bit_xor(F.xxhash64("id", "version")).alias("who"),
                                         F.sum("n_shingles").alias("size")).where("n > 1"))
    # Close copies share many bands; bands with the same classes are compared once.
    groups = shared.groupBy("n", "least", "who").agg(F.min("band").alias("band"),
                                                     F.first("size").alias("size"))
    parts = F.ceil(F.greatest(F.col("n") / part_classes, F.col("size") / PART_SHINGLES))
    members = stage(banded.join(groups.select("band", parts.alias("parts")), "band")
                    .select("band", "parts", "id", "version",
                            F.pmod(F.xxhash64("id", "version", "band"), F.col("parts")).alias("part")),
                    "band_members")
    # Part 0 meets every other part; a band of one part is one tile.
    met = F.when((F.col("part") == 0) & (F.col("parts") > 1),
                 F.sequence(F.lit(1).cast("long"), F.col("parts") - 1)).otherwise(F.array("part"))
    tiles = members.select("band", "id", "version", F.explode(met).alias("part")).select(
        F.xxhash64("band", "part").alias("tile"), "id", "version")
    # An id with several texts belongs to the class of each.
    same_id = (filled.where("shared").select("set_hash", F.col("id").alias("a"))
               .join(classes.select("set_hash", F.col("id").alias("b")), "set_hash").select("a", "b"))
    links = stage(verify_tiles(tiles, docs).union(same_id.where("a != b").distinct()), "links")
    wide = members.where("parts > 2")
    if not wide.isEmpty():
        links = links.union(stage(verify_tiles(_rest(wide, connected_components(links),
                                                     part_classes), docs), "links"))
    return (sketched.join(classes.select("set_hash", F.col("id").alias("class")), "set_hash", "left")
            .join(connected_components(links).withColumnRenamed("node", "class"), "class", "left")
            .select("id", "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
                    .alias("component_id")))


def _rest(members: DataFrame, found: DataFrame, part_classes: int) -> DataFrame:
    """Tiles for wide bands: what is apart from the band's main group, with every part."""
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    sizes = placed.groupBy("band", "component").count()
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("count", "component"))
                                     .alias("main"), F.sum("count").alias("n"),
                                     F.max("count").alias("in_main"))
    placed = placed.join(main, "band").withColumn(
        "rows", F.greatest(F.ceil((F.col("n") - F.col("in_main")) / part_classes), F.lit(1)))
    apart = (placed.where("component != main")
             .withColumn("row", F.pmod(F.xxhash64("id", "version"), F.col("rows")))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    others = (placed.where("in_main < n")
              .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))))
    columns = ["band", "row", "part", "id", "version"]
    return (apart.select(columns).union(others.select(columns))
            .select(F.xxhash64("band", "row", "part").alias("tile"), "id", "version").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its set's size, the smallest id of its group, and whether it stays."""
    found = find_groups(docs.select(F.col(id_column).cast("long").alias("id"),
                                    whole_text(text_column).alias("text")))
    return found.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, and every row without an id.

    Rows that repeat both id and text are kept once.
    """
    stays = (near_duplicates(docs, id_column, text_column)
             .groupBy(id_column).agg(F.bool_or("kept").alias("kept")).where("kept").drop("kept"))
    named = docs.join(stays, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return named.unionByName(docs.where(F.col(id_column).isNull()))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of near-duplicate documents in a folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
