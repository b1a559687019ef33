"""Writers: clean run exports and CSV result folders.

Writers run distributed; only system-level tables, whose size is the number
of systems, are coalesced to a single CSV file.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.rankeval.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def time_stamp() -> str:
    """UTC time stamp used in export names, e.g. 20260316T173324Z."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs named by the session.

    ``spark.rankeval.output.dir`` wins; otherwise the cluster's checkpoint folder
    (``spark.checkpoint.dir``) is used, since every executor can reach it.
    """
    root = (spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a shared folder for outputs")
    return root.rstrip("/")


def new_output_folder(spark: SparkSession, label: str) -> str:
    """A folder name under :func:`output_root` that no earlier run used."""
    return f"{output_root(spark)}/{label}-{time_stamp()}-{uuid.uuid4().hex[:8]}"


def export_runs(runs: DataFrame, folder: str, stamp: str | None = None) -> dict[str, str]:
    """Write runs as header CSV and as Parquet, both named with a time stamp.

    ``folder`` must be new.  Returns the two written paths.
    """
    stamp = stamp or time_stamp()
    csv_path = f"{folder.rstrip('/')}/clean_runs_{stamp}.csv"
    parquet_path = f"{folder.rstrip('/')}/clean_runs_{stamp}.parquet"
    runs.write.mode("errorifexists").option("header", "true").csv(csv_path)
    runs.write.mode("errorifexists").parquet(parquet_path)
    return {"csv": csv_path, "parquet": parquet_path}


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back an :func:`export_runs` CSV copy with its typed schema."""
    schema = "system_name string, query_id string, doc_id string, rank bigint, score double"
    return spark.read.option("header", "true").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: str | None = None) -> None:
    """Write ``df`` as header CSV; ``single_file`` only for small tables."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists").option("header", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def file_report(spark: SparkSession, rows: list[tuple[str, str, str | None, int]]) -> DataFrame:
    """(family, table, metric, data_rows) for the files an export wrote."""
    return spark.createDataFrame(rows, "family string, table string, metric string, data_rows bigint")


def count_by(df: DataFrame, key: str) -> dict[str, int]:
    """Rows per value of ``key`` (a small aggregate, one row per value)."""
    return {r[0]: r[1] for r in df.groupBy(key).agg(F.count(F.lit(1))).collect()}
