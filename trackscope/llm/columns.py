"""Column expressions and small Python helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(column: str | Column) -> Column:
    """The text with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    ``lower`` does just that, and faster, where every character is ASCII.
    """
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold(column: str, parts: int) -> Column:
    """A stable fold number from 0 to ``parts`` - 1: the CRC-32 of the value as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A to Z lower-cased, as UTF-8.

    On bytes, ``lower`` and ``split`` know ASCII only, which is the rule wanted.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()
