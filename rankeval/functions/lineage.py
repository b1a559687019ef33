"""Cut lineage by writing tables to the cluster's checkpoint folder.

Small derived tables that several branches of one job read (per-topic
scores, system means) are written once as Parquet under the folder the
session names in ``spark.checkpoint.dir`` and read back.  The branches then
do not each re-run the scan, parse and ranking beneath them, and a lost
executor recomputes from the written table rather than from the raw lines.
Writing a table computes the plan once, where ``DataFrame.checkpoint``
would compute it a second time to save it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is set.

    ``spark.checkpoint.dir`` is read from the session; a folder set on the
    SparkContext with ``setCheckpointDir`` is used when the setting is absent.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder under the checkpoint folder, read back."""
    path = f"{checkpoint_folder(df.sparkSession)}/rankeval-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables one job writes for itself, deleted when the job ends or fails.

    ``keep`` writes a table and reads it back; ``drop`` deletes one early.
    Leaving the ``with`` block deletes the rest.  Only folders that this
    object created are ever deleted.  A result that outlives the block must be
    written elsewhere first, for example with ``checkpointed``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_folder(spark)}/rankeval-job-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._delete(self.root)

    def new_path(self) -> str:
        """A fresh folder name of this job, for writers that need a path."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self._paths.pop(id(table), None)
        if path:
            self._delete(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
