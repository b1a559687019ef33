"""Parse judgment ("qrels") files: ``topic iteration doc_id grade``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.functions.parsing import field, plain_integer, split_once

# Judgment files of a campaign: the first judgments, and later ones that may revise them.
MAIN_JUDGMENTS = "qrels/adhoc.qrels"
ADDED_JUDGMENTS = "qrels/adhoc.addendum.qrels"


def read_qrels(lines: DataFrame) -> DataFrame:
    """One row per non-blank judgment line: file, topic, document, grade.

    Topic and document stay strings byte for byte.  The grade is the fourth
    field truncated toward zero when it is a plain decimal, otherwise 0.
    Repeated judgments stay separate rows; see ``normalize_qrels``.
    """
    parsed = lines.select("file_name", split_once(F.col("line")).alias("f")).filter(F.size("f") > 0)
    return parsed.select(
        "file_name",
        field(F.col("f"), 1).alias("query_id"),
        field(F.col("f"), 3).alias("doc_id"),
        F.coalesce(plain_integer(field(F.col("f"), 4), "int"), F.lit(0)).alias("relevance"),
    )
