"""Folders of uploaded track files, read as text lines with the name of their file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*|^/+"


def _name_below(spark: SparkSession, folder: str, address: str) -> Column:
    """A file's path below ``folder``, from its address as Spark gives it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = F.regexp_replace(F.lit(files.makeQualified(path).toString()), _SCHEME, "")
    # Some characters of an address are escaped; a plus stands for itself.
    plain = F.url_decode(F.replace(F.col(address), F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(plain, _SCHEME, ""), F.char_length(root) + 2)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of all text files below ``folder``; lines end at a newline.

    Spark splits large files over tasks, so lines have no number (``line_no`` is null).
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return text.select(_name_below(spark, folder, "_metadata.file_path").alias("file_name"),
                       F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name) of all files below ``folder``, empty ones too, which no scan returns.

    The names are those that Spark's driver lists for any read of the folder.
    """
    names = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    files = spark.createDataFrame([(name,) for name in names], "address string")
    return files.select(_name_below(spark, folder, "address").alias("file_name"))
