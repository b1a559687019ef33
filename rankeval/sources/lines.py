"""Where text lines come from.

Every parser in this package reads a DataFrame of text lines with at least
``file_name`` and ``line`` columns.  Such a DataFrame can come from a table
that stores files line by line (``line_table``) or straight from text files
on any Hadoop-compatible file system (``text_lines``).
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LINES = "run_lines"
QREL_LINES = "qrel_lines"
BACKUP_MAP = "backup_map"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of lines (``file_name``, ``line``, ...) in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def run_line_table(spark: SparkSession, folder: str) -> DataFrame:
    """The run files of a campaign, one row per line."""
    return line_table(spark, folder, RUN_LINES)


def qrel_line_table(spark: SparkSession, folder: str) -> DataFrame:
    """The judgment files of a campaign, one row per line."""
    return line_table(spark, folder, QREL_LINES)


def backup_map_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replacement map: ``system_name`` -> ``backup_path`` (a run file name)."""
    return spark.read.parquet(table_path(folder, BACKUP_MAP)).select("system_name", "backup_path")


def folder_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``file_name`` of each file directly in ``folder`` whose name matches ``pattern``, empty files included.

    The pattern is case-sensitive (``input.*``).  Names that start with a dot or an
    underscore are hidden from Spark's readers.
    """
    # The listing that Spark's driver makes for every reader; no file is opened.
    listed = spark.read.option("pathGlobFilter", pattern).text(folder.rstrip("/")).inputFiles()
    return spark.createDataFrame([(unquote(path).rsplit("/", 1)[1],) for path in listed], "file_name string")


def text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Lines of every text file under ``root`` as (file_name, line, file_time).

    ``file_name`` is the path relative to ``root``, so text files and line
    tables name files the same way (``runs/input.sys``).  ``glob`` filters
    file names (for example ``input.*``).  Empty files produce no row.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    base = root.rstrip("/")
    # Paths come back as URLs (file:///x, hdfs://h/x) with blanks and the like encoded; a plus sign stays.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", base) + "/"
    return reader.text(base).select(
        F.substr(path, F.locate(inside, path) + len(inside)).alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )
