"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per distinct text, anti-joined with the index (a sort-merge
join that reads the index as it lies, without a shuffle) and what is new is
appended.  Texts are equal when identical after lower-casing A to Z.

Defined cases: a null text counts as empty; rows that repeat an id share one
verdict; a row without an id is never named as the one that stays, unless no
copy has an id, and then its ``keep_id`` is null and it is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm.columns import ascii_lower, shuffle_width, whole_text
from trackscope.llm.staging import stage


def new_index_name() -> str:
    """A table name that no earlier index has."""
    return f"text_digests_{uuid.uuid4().hex}"


def add_to_index(docs: DataFrame, index: str, id_column: str = "doc_id",
                 text_column: str = "text", buckets: int | None = None) -> DataFrame:
    """Add a batch of documents to the digest index and say which of them stay.

    Returns one row per document: its id, ``keep_id`` (the document that stays
    for this text), ``group_size`` (rows of this batch with the text), ``kept``
    and ``text_sha256``.  Within a batch the largest id stays; a text that the
    index already holds keeps the document stored with it, so adding a batch
    again changes nothing.  ``buckets`` is fixed when the table is created.
    """
    spark = docs.sparkSession
    # Written once: every text is hashed in one pass, and later steps read 40 bytes a row.
    digests = stage(docs.select(F.col(id_column).alias("id"), F.sha2(
        ascii_lower(whole_text(text_column)), 256).alias("text_sha256")), "text_digests")
    groups = digests.groupBy("text_sha256").agg(F.max("id").alias("keep_id"),
                                                F.count("*").alias("group_size"))
    _append_new(spark, groups, index, buckets or shuffle_width(docs))
    kept = spark.table(index).select("text_sha256", "keep_id")
    # Written first, so that Spark can split the rows of a text with very many copies.
    verdicts = stage(groups.drop("keep_id").join(kept, "text_sha256"), "text_verdicts")
    return (digests.join(verdicts, "text_sha256")
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _append_new(spark: SparkSession, groups: DataFrame, index: str, buckets: int) -> None:
    entries = groups.select("text_sha256", "keep_id")
    if spark.catalog.tableExists(index):
        entries = entries.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    (entries.repartition(buckets, "text_sha256").write.mode("append")
     .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index))


def add_in_two_batches(docs: DataFrame, index: str) -> DataFrame:
    """Add the larger half of the ids first, so that the largest id of each text stays.

    The second batch meets the first in the index; group sizes count both.
    """
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    later = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    # Written first: computed once, and Spark can split the rows of a text with very many copies.
    found = stage(add_to_index(docs.where(later), index).union(add_to_index(docs.where(~later), index)),
                  "indexed_texts")
    sizes = stage(found.groupBy("text_sha256").agg(F.count("*").alias("group_size")), "text_group_sizes")
    return (found.drop("group_size").join(sizes, "text_sha256")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def documents_by_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents of a folder in a new digest table and report every document's group."""
    return add_in_two_batches(spark.read.parquet(f"{folder}/documents.parquet"), new_index_name())
