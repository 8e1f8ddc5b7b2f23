"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A text's features are its distinct runs of four to seven characters, hashed to
bins; A to Z are lower-cased and white space is one character.  Each bin's value
is the log-ratio of how often toxic and other texts hold it.  Bins whose counts
could be chance are left out.  A logistic regression over the values, and a
curve fitted to labelled texts that it has not seen, give the probability.

Defined cases: a null text counts as empty and gets the score of a text without
any known run; labels other than 0 and 1 and labels without a document are left
out, and a document with several labels is toxic if one says so; without labels
of both kinds every text gets the share of toxic labels, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import fold, whole_text

LENGTHS = range(4, 8)
BINS = 1 << 20
BLOCK = 1 << 12  # bins that are counted together
PART = 1 << 18  # characters hashed at a time
# Documents of each label that are learned from, at most; one in five of them
# fits the curve.
LEARN_DOCS = 5_000
CURVE_SHARE = 0.2
# Standard errors by which a bin's share of toxic texts must differ from the average.
EVIDENCE = 6.0
PULL = 1e-3
STEPS = 150
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per bin, and the curve from their sum to a probability."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        sums = np.array([self.weights[known_bins(t, self.weights)].sum() for t in texts], np.float64)
        return probability(self.offset + self.slope * sums)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bins(text: str | None) -> Iterator[np.ndarray]:
    """The bins of a text's runs of characters, repeats included, part by part."""
    text = f" {text or ''} "
    for start in range(0, len(text), PART):
        part = text[start:start + PART + LENGTHS[-1] - 1].encode("utf-32-le", "surrogatepass")
        letters = np.frombuffer(part, np.uint32)
        letters = np.where(letters <= 32, np.uint32(32),
                           letters + np.uint32(32) * ((letters >= 65) & (letters <= 90)))
        run = np.full(len(letters), 7, np.uint32)
        for n in range(1, LENGTHS[-1] + 1):
            if len(letters) < n:
                break
            run = (run[:len(letters) - n + 1] ^ letters[n - 1:]) * np.uint32(0x9E3779B1)
            run ^= run >> np.uint32(15)
            if n in LENGTHS:
                yield (run * np.uint32(0x85EBCA6B) >> np.uint32(12)).astype(np.int64)


def known_bins(text: str | None, weights: np.ndarray) -> np.ndarray:
    """The distinct bins of a text that have a weight."""
    found = [part[weights[part] != 0] for part in bins(text)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Per bin, the log-ratio of toxic to other texts with it; 0 where that may be chance.

    ``sample`` has (label, text).  Each task counts into dense blocks, so what is
    shuffled depends on the number of tasks and bins, not on the texts' lengths.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((2, BINS), np.int32), [0, 0]
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[label] += 1
                seen[label][np.unique(np.concatenate([*bins(text.as_py()), np.empty(0, np.int64)]))] += 1
        if any(texts):
            blocks = seen.reshape(2, -1, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(blocks.shape[1])), *[pa.array([b.tobytes() for b in side]) for side in blocks],
                 *[pa.array([n] * blocks.shape[1]) for n in texts]], ["block", "clean", "toxic", "n_clean", "n_toxic"])

    def compare(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        clean, toxic = (sum(np.frombuffer(b, np.int32).astype(np.float64) for b in found[c])
                        for c in ("clean", "toxic"))
        n_clean, n_toxic = found["n_clean"].sum(), found["n_toxic"].sum()
        share, both = n_toxic / (n_clean + n_toxic), clean + toxic
        ratio = (np.log((toxic + share) / n_toxic) - np.log((clean + 1 - share) / n_clean))
        chance = np.sqrt(both * share * (1 - share)) + 1e-9
        kept = np.flatnonzero(np.abs(toxic - both * share) >= EVIDENCE * chance)
        return pd.DataFrame({"bin": key[0] * BLOCK + kept, "ratio": ratio[kept]})

    counts = sample.mapInArrow(count, "block long, clean binary, toxic binary, n_clean long, n_toxic long")
    found = counts.groupBy("block").applyInPandas(compare, "bin long, ratio double").toPandas()
    ratios = np.zeros(BINS)
    ratios[found["bin"]] = found["ratio"]
    return ratios


def fit_weights(texts: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Logistic regression over the ratios of each text's bins, by accelerated gradient steps."""
    kept, column = np.unique(np.concatenate(texts), return_inverse=True)
    row, n = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), len(texts)
    value = ratios[kept][column]

    def sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * weights[column], n)

    def back(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, value * errors[row], len(kept))

    probe = np.ones(len(kept))  # finds the steepest direction, which bounds the step
    for _ in range(10):
        probe = back(sums(probe))
        largest = np.linalg.norm(probe) + 1e-12
        probe = probe / largest
    step = 1 / (largest / 4 / n + PULL)
    weights = ahead = np.zeros(len(kept))
    base, pace = np.log(labels.mean() / (1 - labels.mean())), 1.0
    for _ in range(STEPS):
        errors = probability(sums(ahead) + base) - labels
        moved = ahead - step * (back(errors) / n + PULL * ahead)
        base -= 2 * errors.mean()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
    found = np.zeros(BINS, np.float32)
    found[kept] = weights * ratios[kept]
    return found


def fit_curve(sums: np.ndarray, labels: np.ndarray, counted: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton steps; ``counted`` weights the texts."""
    x, found = np.column_stack([np.ones(len(sums)), sums]), np.zeros(2)
    for _ in range(50):
        p = probability(x @ found)
        slope = x.T @ (counted * (p - labels)) / counted.sum() + 1e-4 * found
        bend = (x.T * (counted * p * (1 - p))) @ x / counted.sum() + 1e-4 * np.eye(2)
        found = found - np.linalg.solve(bend, slope)
    return float(found[0]), float(found[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents, at most :data:`LEARN_DOCS` of each label."""
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    known = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
             .join(texts.select("id"), "id", "left_semi"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    none = np.zeros(BINS, np.float32)
    if len(sizes) < 2:
        return ToxicityModel(none, 30.0 if 1 in sizes else -30.0)
    # A document's place in a stable random order decides whether and for what it is used.
    place = F.pmod(F.xxhash64("id", F.lit("toxicity sample")), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("label") == 1, F.lit(LEARN_DOCS / sizes[1])).otherwise(F.lit(LEARN_DOCS / sizes[0]))
    for_curve = F.pmod(F.xxhash64("id", F.lit("toxicity curve")), F.lit(1000)) < 1000 * CURVE_SHARE
    chosen = known.where(place < share).withColumn("for_curve", for_curve)
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text", "for_curve")
    ratios = log_count_ratios(sample.where("not for_curve").select("label", "text"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "for_curve": batch["for_curve"],
                                "bins": [known_bins(t, ratios) for t in batch["text"]]})

    found = sample.mapInPandas(look_up, "label int, for_curve boolean, bins array<long>").toPandas()
    found["bins"] = [np.asarray(b, np.int64) for b in found["bins"]]  # empty ones come without a type
    curve, rest = found[found["for_curve"]], found[~found["for_curve"]]
    average = float(np.log(sizes[1] / sizes[0]))
    if rest["label"].nunique() < 2 or not ratios.any():
        return ToxicityModel(none, average)
    rest = rest.iloc[np.lexsort((rest["bins"].map(len), rest["label"]))]
    weights = fit_weights(list(rest["bins"]), rest["label"].to_numpy(), ratios)
    if curve["label"].nunique() < 2:
        return ToxicityModel(weights, average)
    label = curve["label"].to_numpy()
    counted = np.where(label == 1, sizes[1] / label.sum(), sizes[0] / (1 - label).sum())
    sums = np.array([weights[b].sum() for b in curve["bins"]], np.float64)
    return ToxicityModel(weights, *fit_curve(sums, label, counted))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score_column: str = "score") -> DataFrame:
    """Add each document's probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn(score_column, score(whole_text(text_column)))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder, learning from all folds but the held-out one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))
