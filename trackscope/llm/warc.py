"""Web pages written as sharded WARC archives, and read back.

Pages are range-sorted by id.  Each task writes gzip members, one per record,
and starts a new file once the current one reaches a compressed size.  Files
get temporary names; the manifest that Spark commits names the files of the
attempts that counted, and only those are then renamed.  Readers go by the
manifest, so what a lost executor leaves behind is never read.

Of pages with equal payloads the one with the largest id is stored as a
response and the others revisit it.  Defined cases: a null page counts as
empty; a page without an id is a response of its own; pages sharing an id and
a payload get the same kind of record each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import shuffle_width, whole_text
from trackscope.plans.workspace import new_run_dir

ROLL_BYTES = 256 << 20
GZIP_LEVEL = 4
CAPTURED = "2000-01-01T00:00:00Z"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "temporary string, file string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")


def record_id(page_id: int | None, digest: str) -> str:
    """The same page always gets the same record id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, html: str, refers_to: int | None,
           captured: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without."""
    payload = html.encode("utf-8", "surrogatepass")
    digest = payload_digest(payload)
    head = HTTP_HEAD.format(len(payload)).encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Length": len(block),
        "Page-Id": "" if page_id is None else page_id,
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to, digest),
                   "Refers-To-Page-Id": refers_to}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """(page_id, payload, refers_to): for pages whose payload another page holds, that page."""
    own = pages.select("page_id", F.sha1("html").alias("payload"),
                       F.octet_length("html").alias("size"))
    stays = own.groupBy("payload").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    return (own.where(F.col("size") >= min_revisit_bytes)
            .join(stays.where("n > 1"), "payload")
            .where(F.col("page_id") != F.col("response"))
            .select("page_id", "payload", F.col("response").alias("refers_to")).distinct())


def range_of(pages: DataFrame, parts: int) -> Column:
    """The range, from 0, that a page id falls into; equal pages always get equal ranges.

    Bounds come from a sample of about 100 ids a range, which the ids' hashes choose:
    Spark's own range partitioning draws a new sample at every run.
    """
    ids = pages.select("page_id").where("page_id is not null")
    share = max(1, ids.count() // (100 * parts))
    chosen = sorted(r[0] for r in ids.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0).collect())
    bounds = sorted({chosen[i * len(chosen) // parts] for i in range(1, parts)} if chosen else ())
    above = F.filter(F.lit(bounds).cast("array<long>"), lambda bound: bound <= F.col("page_id"))
    return F.when(F.col("page_id").isNull(), 0).otherwise(F.size(above))


def write_warc(pages: DataFrame, target: str, min_revisit_bytes: int = 0,
               roll_bytes: int = ROLL_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in the folder ``target``; return the manifest.

    ``target`` must be new, and reachable from every executor.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        whole_text("html").alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(target)
        where.create_dir(folder, recursive=True)
        task, done = TaskContext.get(), []
        out, state = None, {}
        current, held_by = None, {}  # of the current page id: payloads that another page holds

        def close() -> None:
            if out:
                out.close()
                done.append((state["temporary"], state["file"], state["records"], state["bytes"],
                             state["sha"].hexdigest()))

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for page_id, url, html, payload, refers_to in zip(*columns):
                if page_id != current:
                    current, held_by = page_id, {}
                if html is None:
                    held_by[payload] = refers_to
                    continue
                refers_to = held_by.get(hashlib.sha1(
                    html.encode("utf-8", "surrogatepass")).hexdigest()) if held_by else None
                if not out or state["bytes"] >= roll_bytes:
                    close()
                    name = f"part-{task.partitionId():06d}-{len(done):04d}.warc.gz"
                    state = {"file": name, "records": 0, "bytes": 0, "sha": hashlib.sha256(),
                             "temporary": f"_writing-{task.taskAttemptId()}-{name}"}
                    out = where.open_output_stream(f"{folder}/{state['temporary']}", compression=None)
                # A fixed time in the gzip header keeps equal input giving equal files.
                member = gzip.compress(record(page_id, url, html, refers_to, captured),
                                       GZIP_LEVEL, mtime=0)
                out.write(member)
                state["sha"].update(member)
                state["records"] += 1
                state["bytes"] += len(member)
        close()
        yield pa.RecordBatch.from_pandas(pd.DataFrame(
            done, columns=[f.split()[0] for f in MANIFEST.split(", ")]), preserve_index=False)

    # Revisits travel as rows of their own, ahead of their page, so that pages are shuffled once.
    ordered = (rows.unionByName(revisits(rows, min_revisit_bytes), allowMissingColumns=True)
               .repartitionById(shuffle_width(pages), range_of(rows, shuffle_width(pages)))
               .sortWithinPartitions("page_id", F.col("html").isNotNull(), "url", "html")
               .select("page_id", "url", "html", "payload", "refers_to"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{target}/_written")
    written = spark.read.parquet(f"{target}/_written")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(target)
        for batch in batches:
            for row in batch.to_pylist():
                there = where.get_file_info(f"{folder}/{row['temporary']}").type
                if there != fs.FileType.NotFound:  # else an earlier attempt has renamed it
                    where.move(f"{folder}/{row['temporary']}", f"{folder}/{row['file']}")
            yield batch

    written.mapInArrow(publish, MANIFEST).drop("temporary").write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(unpack.decompress(data))
        if unpack.eof:
            yield b"".join(parts)
            data, unpack, parts = unpack.unused_data, zlib.decompressobj(31), []
            data = data or stream.read(1 << 20)
        else:
            data = stream.read(1 << 20)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(raw: bytes) -> dict:
    """The fields of one record; checks its length and digests."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if rest[len(block):] != b"\r\n\r\n" or f"sha1:{payload_digest(block)}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = {k: int(fields[k]) if fields.get(k) else None for k in ("Page-Id", "Refers-To-Page-Id")}
    return {"page_id": number["Page-Id"], "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_bytes": int(fields["Payload-Length"]),
            "payload_digest": digest, "refers_to": number["Refers-To-Page-Id"], "payload": payload}


def read_warc(spark: SparkSession, target: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives that the manifest in ``target`` names, one row each."""
    names = [f.split()[0] for f in RECORDS.split(", ")]
    schema = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(),
                                        "binary": pa.binary()}[f.split()[1]])
                        for f in RECORDS.split(", ")])
    keep = names if with_payload else names[:-1]
    schema = pa.schema([schema.field(n) for n in keep])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with where.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for raw in members(stream):
                        rows.append({k: v for k, v in parse_record(raw).items() if k in keep})
                        size += len(raw)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.parquet(f"{target}/manifest").select("file")
    return (files.repartition(shuffle_width(files), "file")
            .mapInArrow(read, ", ".join(f for f in RECORDS.split(", ") if f.split()[0] in keep)))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder, then read the archives back and list their records."""
    target = new_run_dir(spark, "warc")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_warc(spark, target, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
