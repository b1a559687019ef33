"""A campaign: the run lines, judgment lines and replacement map it reads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankeval.operators.metrics import DEFAULT_DEPTHS, topic_scores
from rankeval.operators.ranking import drop_invalid_rows
from rankeval.operators.relevance import normalize_qrels
from rankeval.sources.lines import backup_map_table, qrel_line_table, run_line_table, text_lines
from rankeval.sources.qrels import read_qrels
from rankeval.sources.runs import RUN_FOLDER, load_runs, read_run


@dataclass
class Campaign:
    """Inputs of one evaluation campaign, all as lazy DataFrames."""

    run_lines: DataFrame
    qrel_lines: DataFrame
    backup_map: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.run_lines.sparkSession

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Campaign:
        """Campaign stored as Parquet line tables in ``folder``."""
        return cls(run_line_table(spark, folder), qrel_line_table(spark, folder), backup_map_table(spark, folder))

    @classmethod
    def from_text(cls, spark: SparkSession, run_root: str, qrel_root: str,
                  backup_map: DataFrame | None = None) -> Campaign:
        """Campaign stored as plain text files under two roots."""
        return cls(text_lines(spark, run_root), text_lines(spark, qrel_root), backup_map)

    def runs(self, folders: str | Sequence[str] | None = RUN_FOLDER) -> DataFrame:
        """Parsed run rows of the files under ``folders`` (None: all)."""
        return read_run(self.run_lines, folders)

    def loaded_runs(self, folder: str = RUN_FOLDER) -> DataFrame:
        """:func:`load_runs` over ``folder``: fails when nothing loads."""
        return load_runs(self.run_lines, folder)

    def valid_runs(self, folder: str = RUN_FOLDER) -> DataFrame:
        """Run rows with all five fields present: the rows scoring uses."""
        return drop_invalid_rows(self.runs(folder))

    def raw_qrels(self) -> DataFrame:
        return read_qrels(self.qrel_lines)

    def qrels(self) -> DataFrame:
        """Normalized judgments: one highest grade per (topic, document)."""
        return normalize_qrels(self.raw_qrels())

    def scores(self, depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
        """Per-topic P, MAP and nDCG of the submitted runs."""
        return topic_scores(self.valid_runs(), self.qrels(), depths)
