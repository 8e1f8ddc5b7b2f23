"""SentencePiece encoding and decoding in Spark.

An Aho-Corasick automaton over the vocabulary reads a text once.  At each
position its output links give every piece that ends there, and each is tried
as the last piece of the best segmentation so far.  Scores of a merge
vocabulary are merge priorities, so the best segmentation is the one that the
merges would leave: a piece may follow another if merging both their texts
gives just those two.  One piece per position passes, which makes one pass
enough and gives the ids of the sentencepiece library.

Characters outside the vocabulary become byte pieces.  Defined cases: a null
text counts as empty and has no ids; a text holding U+2581, which stands for a
space in pieces, decodes to a space there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import whole_text
from trackscope.llm.pieces import SPACE, PieceVocabulary, read_piece_model

# No piece goes on past the end of a word, so texts are encoded word by word.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# What each Python worker remembers: at most about 30 MB of words and as much of pairs of pieces.
REMEMBERED_WORDS = 100_000
REMEMBERED_PAIRS = 1 << 18


class PieceCodec:
    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self.by_word = all(SPACE not in p.lstrip(SPACE) for p in self.vocabulary.text)
        self.automaton = self.vocabulary.matcher({p: (len(p), i) for p, i in self.vocabulary.text.items()})
        self.pairs: dict[int, bool] = {}  # by both ids: whether the second piece may follow the first
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        ids: list[int] = []
        for word in WORD.findall(marked) if self.by_word else [marked]:
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                found = self.known[word] = self._encode_word(word)
            ids += found
        return ids

    def _encode_word(self, word: str) -> list[int]:
        starts = [0] * (len(word) + 1)  # of the last piece in the best segmentation up to here
        last_ids = [-1] * (len(word) + 1)  # that piece's id; -1 for a character outside the vocabulary
        done = 0
        for last, (length, piece) in self.automaton.iter(word):
            end = last + 1
            while done < last:  # a character that no piece ends with stands alone
                done += 1
                starts[done] = done - 1
            if done == end:
                continue
            start = end - length
            # Longer pieces come first; the single character is what is left when none passes.
            if length == 1 or start == 0 or self.follows(word, starts[start], start, end, last_ids[start], piece):
                starts[end], last_ids[end], done = start, piece, end
        while done < len(word):
            done += 1
            starts[done] = done - 1
        found, end = [], len(word)
        while end:
            found.append((last_ids[end], end))
            end = starts[end]
        ids: list[int] = []
        for piece, end in reversed(found):
            if piece >= 0:
                ids.append(piece)
            elif self.vocabulary.byte_ids:
                ids += [self.vocabulary.byte_ids[b] for b in word[end - 1].encode("utf-8", "surrogatepass")]
            else:
                ids.append(self.vocabulary.unknown)
        return ids

    def follows(self, word: str, before: int, start: int, end: int, before_id: int, piece_id: int) -> bool:
        """Whether merging would leave the pieces from ``before`` to ``start`` and on to ``end``."""
        pair = before_id * len(self.vocabulary.data) + piece_id
        passes = self.pairs.get(pair) if before_id >= 0 else None
        if passes is None:
            passes = self.merge(word[before:end]) == [word[before:start], word[start:end]]
            if before_id >= 0:
                if len(self.pairs) >= REMEMBERED_PAIRS:
                    self.pairs.clear()
                self.pairs[pair] = passes
        return passes

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until no pair is a piece."""
        parts, text_ids, scores = list(text), self.vocabulary.text, self.vocabulary.scores
        while len(parts) > 1:
            best, place = None, -1
            for i in range(len(parts) - 1):
                found = text_ids.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or scores[found] > best):
                    best, place = scores[found], i
            if place < 0:
                break
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


@lru_cache(maxsize=1)
def piece_bytes(model: bytes) -> list[bytes]:
    return PieceVocabulary(model).data


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text",
                 ids_column: str = "ids") -> DataFrame:
    """Add the piece ids of each text."""
    file = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        run = codec(file.value).encode
        ids = [np.array(run(text.as_py()), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    # Spark would repeat a deterministic function for each column derived from its ids.
    return docs.withColumn(ids_column, encode.asNondeterministic()(whole_text(text_column)))


def decode_ids(docs: DataFrame, model: bytes, ids_column: str = "ids",
               text_column: str = "text") -> DataFrame:
    """Add the text that the piece ids stand for."""
    file = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        data = piece_bytes(file.value)

        def text(found: pa.ListScalar) -> str | None:
            if not found.is_valid:
                return None
            pieces = b"".join(map(data.__getitem__, found.values.to_numpy(zero_copy_only=False).tolist()))
            return pieces.decode("utf-8", "replace").removeprefix(" ")

        return pa.array(map(text, ids), pa.string())

    return docs.withColumn(text_column, decode(ids_column))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents of a folder, decode the ids and tell whether the text came back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = read_piece_model()
    encoded = encode_texts(docs, model)
    return (decode_ids(encoded, model, text_column="decoded")
            .select("doc_id", "ids", F.size("ids").alias("n_ids"),
                    (F.col("decoded") == whole_text("text")).alias("round_trip")))
