"""Quality scores from how well a text compresses with known good and bad text.

Two zstandard dictionaries are built from all labelled text: tasks condense their
share to dictionaries, and these again, until one of each label is left.  A text is
compressed in short chunks with each; the difference of the two sizes over their sum, and
the size with the good dictionary over the text's length, go through a
logistic curve fitted to all labelled documents.  For that, each half of them is
compressed with what the other half taught, as a text is shortened too well by a
dictionary that it is part of.  The second figure is the scale of the
first: junk that repeats itself compresses well with either dictionary.

Defined cases: a null text counts as empty; an empty text gets the score of an
empty chunk; labels other than 0 and 1 and labels without a document are left
out; without labels of both kinds every document gets the share of good ones,
or 1 where there are no labels at all, so that a filter keeps what it cannot judge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import fold, whole_text
from trackscope.llm.staging import stage

CHUNK = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
CONDENSED_BYTES = 8 << 20  # of text that become one dictionary at a time
GOOD_FROM = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for bad and good text, and the curve over their features.

    Features are taken to the nearest value that the curve was fitted on: texts that
    a dictionary holds themselves lie far outside.
    """

    bad: bytes
    good: bytes
    curve: tuple[float, ...]
    constant: float | None = None
    lowest: tuple[float, float] = (-1.0, 0.0)
    highest: tuple[float, float] = (1.0, np.inf)

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        figures = np.clip(features(texts, self.bad, self.good), self.lowest, self.highest)
        return 1 / (1 + np.exp(-np.clip(terms(figures) @ np.array(self.curve), -30, 30)))


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)] or [b""]


def features(texts: Iterator[str], bad: bytes, good: bytes) -> np.ndarray:
    """Per text, the normalised size difference and the size per byte with the good dictionary."""
    with_bad, with_good = compressor(bad).compress, compressor(good).compress
    rows = []
    for text in texts:
        parts = chunks(text)
        b = sum(len(with_bad(p)) for p in parts)
        g = sum(len(with_good(p)) for p in parts)
        rows.append(((b - g) / (b + g), g / max(1, sum(map(len, parts)))))
    return np.array(rows).reshape(-1, 2)


def terms(figures: np.ndarray) -> np.ndarray:
    """The curve's inputs: both features, their squares and their product."""
    d, r = figures[:, 0], figures[:, 1]
    return np.column_stack([np.ones(len(d)), d, r, d * d, d * r, r * r])


def fit_curve(figures: DataFrame) -> tuple[float, ...]:
    """Logistic regression of ``label`` on the terms of the features ``d`` and ``r``, with a slight pull to zero."""
    d, r = F.col("d"), F.col("r")
    rows = figures.select(F.col("label").cast("double").alias("label"),
                          array_to_vector(F.array(d, r, d * d, d * r, r * r)).alias("features"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=100, tol=1e-8).fit(rows)
    return (fitted.intercept, *fitted.coefficients.tolist())


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(half, label, chunk) of (half, label, text)."""
    for batch in batches:
        rows = [(half, label, part) for half, label, text in zip(batch["half"], batch["label"], batch["text"])
                for part in chunks(text) if len(part) >= 8]
        yield pd.DataFrame(rows, columns=["half", "label", "chunk"])


def condense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chunks of a dictionary in place of each bounded run of chunks of one half and label."""
    held: dict[tuple[int, int], list[bytes]] = {}
    sizes: dict[tuple[int, int], int] = {}

    def flush(key: tuple[int, int]) -> pd.DataFrame:
        parts, size = held.pop(key), sizes.pop(key)
        if size > DICTIONARY_BYTES:
            content = build_dictionary(parts)
            parts = [content[i:i + CHUNK] for i in range(0, len(content), CHUNK)]
        return pd.DataFrame({"half": key[0], "label": key[1], "chunk": parts})

    for batch in batches:
        for half, label, chunk in zip(batch["half"], batch["label"], batch["chunk"]):
            key = (half, label)
            held.setdefault(key, []).append(chunk)
            sizes[key] = sizes.get(key, 0) + len(chunk)
            if sizes[key] >= CONDENSED_BYTES:
                yield flush(key)
    for key in list(held):
        yield flush(key)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Learn from all labelled documents."""
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    known = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label")))
    labelled = texts.join(known, "id").select(
        F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(2)).cast("int").alias("half"), "label", "text")
    sizes = {r["label"]: r["bytes"] for r in
             labelled.groupBy("label").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(sizes) < 2:
        return QualityModel(b"", b"", (), constant=float(next(iter(sizes), 1)))

    pieces, size = labelled.mapInPandas(cut, "half int, label int, chunk binary"), sum(sizes.values())
    while size > CONDENSED_BYTES:
        pieces = stage(pieces.mapInPandas(condense, pieces.schema), "quality_pieces")
        size = pieces.agg(F.sum(F.octet_length("chunk"))).first()[0]
        pieces = pieces.coalesce(-(-size // (2 * CONDENSED_BYTES)))
    samples = (pieces.toPandas().sort_values(["label", "chunk"]).sample(frac=1, random_state=0))

    def dictionaries(rows: pd.DataFrame) -> tuple[bytes, bytes]:
        bad, good = (build_dictionary([bytes(c) for c in rows["chunk"][rows["label"] == label]]) for label in (0, 1))
        return bad, good

    others = [dictionaries(samples[samples["half"] != half]) for half in (0, 1)]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, rows in batch.groupby("half"):
                figures = features(rows["text"], *others[half])
                yield pd.DataFrame({"label": rows["label"], "d": figures[:, 0], "r": figures[:, 1]})

    figures = stage(labelled.mapInPandas(measure, "label int, d double, r double"), "quality_figures")
    low_d, low_r, high_d, high_r = figures.agg(F.min("d"), F.min("r"), F.max("d"), F.max("r")).first()
    return QualityModel(*dictionaries(samples), fit_curve(figures), lowest=(low_d, low_r), highest=(high_d, high_r))


def build_dictionary(parts: list[bytes]) -> bytes:
    """A trained dictionary, or one of plain content where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:].ljust(8, b" ")


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """Add each document's score, from 0 to 1; higher means more likely good."""
    if model.constant is not None:
        return docs.withColumn(score_column, F.lit(model.constant))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.withColumn(score_column, score(whole_text(text_column)))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from; one fold of four is held out to test on."""
    return labels.where(fold("doc_id", 4) != 2)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder, learning from all folds but the held-out one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, training_labels(labels))
    return (score_quality(docs, model)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
