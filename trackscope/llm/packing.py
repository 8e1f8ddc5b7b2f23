"""Pack tokenized documents into training sequences of several window sizes.

Documents longer than the largest window give whole windows of their own; what
is left of each document is routed to the smallest window that holds it.
Windows are filled from the largest size down: a gap takes the longest
document end that fits, from shorter tiers too, and a document is cut only
when nothing fits.  Sequences of one window size form step groups of equal
token counts, so every training step does the same work.

Each task packs what it reads, holding at most ``pool_tokens`` tokens plus one
document, and nothing is shuffled.  Sequences of a smaller window are always
full; one of the largest may lack fewer than ``min_piece`` tokens.

Defined cases: a null text counts as empty; an empty text is its end token; an
id that is null or repeats is packed like any other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import whole_text

WINDOW = 2048
TIERS = (2048, 1024, 512, 256)
END_ID = 1
POOL_TOKENS = 4_000_000
MIN_PIECE = 16
STEP_TOKENS = 1 << 17

# How the split pattern of byte-level vocabularies cuts text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECES = ("sequence_id long, offset long, start long, length long, doc_tokens long, "
          "window int, step_group long, ids binary")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def text_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids under a byte-level BPE tokenizer file.

    The merges run in tiktoken, which gives the ids of the tokenizers library
    several times faster.  As there, an added token in a text gets its own id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in piece): i
             for piece, i in spec["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:  # its patterns give up on very long runs of white space
            ids = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4")

    return encode


class Packer:
    """Fills windows from a pool of document ends."""

    def __init__(self, tiers: tuple[int, ...], min_piece: int, step_tokens: int, base: int):
        self.tiers, self.min_piece, self.step_tokens = tiers, min_piece, step_tokens
        self.ends: list[list[tuple]] = [[] for _ in range(tiers[0])]  # by length
        self.lengths = 0  # bit n is set while an end of n tokens waits
        self.waiting = 0
        self.next_sequence = self.next_group = base
        self.groups: dict[int, tuple[int, int]] = {}  # window: its open step group and tokens there

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; yield the whole windows it fills by itself."""
        window, total = self.tiers[0], len(ids)
        for start in range(0, total - window + 1, window):
            yield from self._sequence(window, [(key, ids[start:start + window], start, total)])
        if total % window:
            self._wait((key, ids[total - total % window:].copy(), total - total % window, total))

    def pack(self, last: bool) -> Iterator[tuple]:
        """Fill windows, largest first, while the pool can fill them; empty it if ``last``."""
        for window in self.tiers:
            while self.waiting >= self.tiers[0] and self.lengths >> (window // 2 + 1):
                yield from self._fill(window)
        while self.waiting >= self.tiers[0] or last and self.waiting:
            # The rest of the task's input goes to ever smaller powers of two, without padding.
            yield from self._fill(min(self.tiers[0], 1 << (self.waiting.bit_length() - 1)))

    def _wait(self, end: tuple) -> None:
        n = len(end[1])
        self.ends[n].append(end)
        self.lengths |= 1 << n
        self.waiting += n

    def _take(self, n: int) -> tuple:
        end = self.ends[n].pop()
        if not self.ends[n]:
            self.lengths &= ~(1 << n)
        self.waiting -= n
        return end

    def _fill(self, window: int) -> Iterator[tuple]:
        pieces, gap = [], window
        while gap and self.waiting:
            fits = self.lengths & ((2 << gap) - 1)
            if fits:
                end = self._take(fits.bit_length() - 1)
            elif window == self.tiers[0] and gap < self.min_piece:
                break
            else:
                longer = self.lengths >> gap
                key, ids, start, total = self._take(gap + (longer & -longer).bit_length() - 1)
                self._wait((key, ids[gap:], start + gap, total))
                end = (key, ids[:gap], start, total)
            pieces.append(end)
            gap -= len(end[1])
        yield from self._sequence(window, pieces)

    def _sequence(self, window: int, pieces: list[tuple]) -> Iterator[tuple]:
        group, tokens = self.groups.get(window, (None, self.step_tokens))
        if tokens + window > self.step_tokens:
            group, tokens = self.next_group, 0
            self.next_group += 1
        self.groups[window] = group, tokens + window
        offset = 0
        for key, ids, start, total in pieces:
            yield (key, self.next_sequence, offset, start, len(ids), total, window, group,
                   ids.tobytes())
            offset += len(ids)
        self.next_sequence += 1


def pack(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
         text_column: str = "text", end_id: int = END_ID, tiers: tuple[int, ...] = TIERS,
         pool_tokens: int = POOL_TOKENS, min_piece: int = MIN_PIECE,
         step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the number of the document's tokens before it and
    ``offset`` its place in the sequence.  ``tokenizer_json`` is the content of
    a byte-level BPE tokenizer file.  ``docs`` should come straight from files:
    a task that runs again then packs the same rows in the same order.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_column].dataType
    names = ["id", *(f.split()[0] for f in PIECES.split(", "))]

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(spec.value)
        packer = Packer(tiers, min_piece, step_tokens, TaskContext.get().partitionId() << 40)
        schema = None
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema)], names)

        for batch in batches:
            schema = schema or [batch.schema.field(0).type, *[pa.int64()] * 5, pa.int32(),
                                pa.int64(), pa.binary()]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id))
                rows.extend(packer.add(key, ids))
                if packer.waiting >= pool_tokens:
                    rows.extend(packer.pack(last=False))
                if len(rows) >= 4096:
                    yield flush()
        if schema:
            rows.extend(packer.pack(last=True))
            yield flush()

    return (docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
            .mapInArrow(pack_task, f"id {id_type.simpleString()}, {PIECES}")
            .withColumnRenamed("id", id_column))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    return (pack(docs, tokenizer_json)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset", "window", "step_group"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer())
