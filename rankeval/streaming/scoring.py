"""Keep per-topic scores current while run files arrive.

New files in a landing folder (Parquet files of text lines with columns
``line_id``, ``line``, ``file_time`` and the partition column ``file_name``)
are read as a stream, oldest modification time first.  Each micro-batch:

1. parses and validates its lines and writes the valid rows to
   ``<table>/rows``, partitioned by file, with dynamic partition overwrite;
2. re-scores every system that appears in the batch from all of that
   system's stored rows, and writes ``<table>/scores`` partitioned by
   system, again replacing only those systems' partitions.  Rows of other
   systems are filtered out while the table is read, so a batch shuffles no more
   when many files have arrived.

Both writes replace whole partitions, so replaying a batch after a failure
gives the same tables; the stream's checkpoint records which files were
consumed, so a restart continues with the next unseen file and never
processes one twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankeval.functions.lineage import checkpointed
from rankeval.operators.metrics import DEFAULT_DEPTHS, SCORE_COLUMNS, topic_scores
from rankeval.operators.ranking import drop_invalid_rows
from rankeval.sources.runs import RUN_FOLDER, read_run

LINE_SCHEMA = "line_id bigint, line string, file_time timestamp, file_name string"
ROW_SCHEMA = "system_name string, query_id string, doc_id string, rank bigint, score double, file_name string"
SCORE_SCHEMA = "query_id string, metric string, k int, value double, system_name string"


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def score_batch(batch: DataFrame, qrels: DataFrame, table: str, depths: Sequence[int] = DEFAULT_DEPTHS,
                folder: str = RUN_FOLDER) -> None:
    """Store one batch's valid rows and re-score the systems it touched."""
    spark = batch.sparkSession
    rows = drop_invalid_rows(read_run(batch, folder)).persist()
    try:
        touched = [r[0] for r in rows.select("system_name").distinct().collect()]
        if not touched:
            return
        _replace_partitions(rows, f"{table}/rows", "file_name")
        stored = spark.read.schema(ROW_SCHEMA).parquet(f"{table}/rows").filter(F.col("system_name").isin(touched))
        _replace_partitions(topic_scores(stored, qrels, depths), f"{table}/scores", "system_name")
    finally:
        rows.unpersist()


def start_run_scoring(spark: SparkSession, landing: str, qrels: DataFrame, table: str, checkpoint: str,
                      depths: Sequence[int] = DEFAULT_DEPTHS, files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; ``qrels`` are normalized judgments (static).

    Judgments with a grade are written once under the checkpoint folder; every batch reads those.
    With ``available_now`` the stream processes every file present and
    stops; otherwise it keeps polling the landing folder.
    """
    graded = checkpointed(qrels.filter("relevance <> 0"))
    stream = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: score_batch(batch, graded, table, depths))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """The current per-topic scores written by the stream."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{table}/scores").select(*SCORE_COLUMNS)
