"""Parse run files into typed rows, and report what loading found.

A run line is ``topic Q0 doc_id rank score system``.  Parsing keeps every
non-blank line as one row: invalid numbers become NULL and the row stays, so
that validation can see and count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankeval.functions.parsing import evaluate_once, field, plain_double, plain_integer, split_once
from rankeval.sources.lines import folder_files, text_lines

RUN_COLUMNS = ["file_name", "system_name", "query_id", "doc_id", "rank", "score"]
RUN_FOLDER = "runs/"
BACKUP_FOLDER = "backups/"


def _in_folders(lines: DataFrame, folders: str | Sequence[str] | None) -> DataFrame:
    if folders is None:
        return lines
    if isinstance(folders, str):
        folders = [folders]
    cond = None
    for prefix in folders:
        c = F.col("file_name").startswith(prefix)
        cond = c if cond is None else cond | c
    return lines.filter(cond)


def _typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line typed as a run row, with ``blank`` for lines with no field."""
    parsed = lines.select("file_name", *keep, split_once(F.col("line")).alias("f"))
    fields = F.coalesce(F.size("f"), F.lit(0))
    wide = fields > 6
    typed = parsed.select(
        "file_name",
        field(F.col("f"), 6).alias("system_name"),
        field(F.col("f"), 1).alias("query_id"),
        field(F.col("f"), 3).alias("doc_id"),
        F.when(~wide, plain_integer(field(F.col("f"), 4))).alias("rank"),
        F.when(~wide, plain_double(field(F.col("f"), 5))).alias("score"),
        *keep,
        (fields <= 0).alias("blank"), fields.alias("fields"),
    )
    return evaluate_once(typed)


def read_run(lines: DataFrame, folders: str | Sequence[str] | None = RUN_FOLDER,
             keep: Sequence[str] = ()) -> DataFrame:
    """Typed run rows from the lines of the files in ``folders``.

    ``folders`` is a file-name prefix or a list of them (``None`` for all).
    Blank lines give no row.  A line with more than six fields keeps topic,
    document and system but has NULL rank and score.  ``keep`` names extra
    line columns to carry along (for example ``file_time``).
    """
    typed = _typed_lines(_in_folders(lines, folders), keep)
    return typed.filter(~F.col("blank")).drop("blank", "fields")


def coerce_run(lines: DataFrame, folders: str | Sequence[str] | None = RUN_FOLDER) -> DataFrame:
    """The numeric rule on its own: same rows as :func:`read_run`.

    Rank and score become numbers only when they are plain decimals, rank
    truncated toward zero; anything else (nan, inf, 1d, 1,5, -, x, empty) is
    NULL and the row is kept.
    """
    return read_run(lines, folders)


def load_runs(lines: DataFrame, folder: str = RUN_FOLDER) -> DataFrame:
    """All run files under ``folder`` as one table, skipping empty files.

    Raises ``FileNotFoundError`` when the folder holds no file and
    ``ValueError`` when no file yields a row.  The two checks are ``limit 1``
    probes; the returned DataFrame stays lazy.
    """
    files = _in_folders(lines, folder)
    if not files.select("file_name").limit(1).collect():
        raise FileNotFoundError(f"no run file under {folder!r}")
    runs = read_run(lines, folder)
    if not runs.select("file_name").limit(1).collect():
        raise ValueError(f"no run file under {folder!r} holds a readable line")
    return runs


def load_run_folder(spark: SparkSession, folder: str, pattern: str = "*") -> tuple[DataFrame, DataFrame]:
    """Run rows of the matching text files directly in ``folder``, and ``file_name, rows`` of every such file.

    The files are listed apart from the scan of their lines, so an empty file is
    reported with 0 rows.  Raises ``FileNotFoundError`` when no file matches and ``ValueError`` when none
    yields a row.
    """
    files = folder_files(spark, folder, pattern)
    if files.isEmpty():
        raise FileNotFoundError(f"no file in {folder!r} matches {pattern!r}")
    runs = read_run(text_lines(spark, folder, pattern).filter(~F.contains("file_name", F.lit("/"))), None)
    counts = runs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    report = files.join(counts, "file_name", "left").select("file_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))
    if runs.isEmpty():
        raise ValueError(f"no file in {folder!r} that matches {pattern!r} holds a readable line")
    return runs, report


def judge_run_lines(lines: DataFrame) -> DataFrame:
    """Every line of ``lines`` (line_id, file_name, line) that is not blank, as a run row with ``reason``.

    ``reason`` is NULL for a usable line: six fields, and a rank and score that are plain numbers.
    Otherwise it is the first that applies of missing_field, extra_field, bad_rank and bad_score.
    """
    typed = _typed_lines(lines, ["line_id", "line"]).filter(~F.col("blank"))
    reason = (F.when(F.col("fields") < 6, "missing_field").when(F.col("fields") > 6, "extra_field")
              .when(F.col("rank").isNull(), "bad_rank").when(F.col("score").isNull(), "bad_score"))
    return typed.select("line_id", "line", *RUN_COLUMNS, reason.alias("reason"))


def load_report(lines: DataFrame) -> DataFrame:
    """Per run file: rows loaded, skipped when empty, invalid-number rows.

    Every file name in ``lines`` appears, including empty files: one
    aggregate over all lines counts the non-blank ones per file.
    """
    typed = _typed_lines(lines)
    loaded = ~F.col("blank")
    per_file = typed.groupBy("file_name").agg(
        F.count_if(loaded).cast("bigint").alias("rows_loaded"),
        F.count_if(loaded & (F.col("rank").isNull() | F.col("score").isNull())).cast("bigint").alias("invalid_rows"),
    )
    return per_file.select(
        "file_name", "rows_loaded", (F.col("rows_loaded") == 0).alias("skipped"),
        "invalid_rows", (F.col("invalid_rows") > 0).alias("has_invalid"),
    )


def load_backup_run(lines: DataFrame, backup_map: DataFrame) -> DataFrame:
    """Status of each backup file named by the replacement map.

    ``status`` is ``missing`` when no line carries that file name, ``empty``
    when the file parses to no row and ``loaded`` otherwise, with row, system
    and topic counts.  Only the files named in the map are scanned, through a
    semi join on the file name, and one aggregate gives every count.
    """
    paths = backup_map.select("backup_path").distinct()
    named = lines.join(paths.withColumnRenamed("backup_path", "file_name"), "file_name", "left_semi")
    typed = _typed_lines(named)
    loaded = ~F.col("blank")
    per_file = typed.groupBy("file_name").agg(
        F.count_if(loaded).cast("bigint").alias("rows_loaded"),
        F.countDistinct(F.when(loaded, F.col("system_name"))).cast("bigint").alias("systems"),
        F.countDistinct(F.when(loaded, F.col("query_id"))).cast("bigint").alias("topics"),
    )
    out = paths.join(per_file, paths.backup_path == per_file.file_name, "left")
    rows = F.coalesce("rows_loaded", F.lit(0))
    return out.select(
        "backup_path",
        F.when(F.col("file_name").isNull(), F.lit("missing"))
        .when(rows == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
        .alias("status"),
        rows.alias("rows_loaded"),
        F.coalesce("systems", F.lit(0)).alias("systems"),
        F.coalesce("topics", F.lit(0)).alias("topics"),
    )
