"""Data-quality checks and repair of run tables.

Each check returns a DataFrame of findings.  The gates (``replace_noisy_runs``
and ``validate_final_runs``) raise where a campaign must stop; they bring to
the driver only small findings (offending systems, topics or files), never
run rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.functions.parsing import DEFAULT_TOPIC_PATTERN, full_match
from rankeval.operators.ranking import LIST_KEY, number_rows
from rankeval.sources.runs import read_run

DEFAULT_DOC_THRESHOLD = 950
PROFILED_COLUMNS = ["system_name", "query_id", "doc_id", "rank", "score"]


def null_profile(runs: DataFrame) -> DataFrame:
    """Row count and NULL count per run column, plus an ``all`` row (sum)."""
    counts = runs.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS],
    )
    total = sum((F.col(c) for c in PROFILED_COLUMNS[1:]), F.col(PROFILED_COLUMNS[0]))
    counts = counts.withColumn("all", total)
    names = PROFILED_COLUMNS + ["all"]
    return counts.unpivot("row_count", names, "column_name", "null_count").select(
        "column_name", F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint")
    )


def rank_start_check(runs: DataFrame) -> DataFrame:
    """How many lists start at each smallest submitted rank."""
    starts = runs.groupBy(*LIST_KEY).agg(F.min("rank").alias("min_rank"))
    return starts.groupBy("min_rank").agg(F.count(F.lit(1)).alias("list_count"))


DUPLICATE_KEY = ["system_name", "query_id", "doc_id"]


def find_duplicates(runs: DataFrame) -> DataFrame:
    """Second and later rows of a (system, topic, document), best score first.

    Rows with a NULL key are ignored.  ``occurrence`` is the 2-based position
    of the repeat in score-descending, rank-ascending order; a document
    repeated any number of times is numbered across tasks.  Counts of key hashes pick the
    rows that may repeat, and only those are put in order.  ``runs`` are read twice.
    """
    key = DUPLICATE_KEY
    rows = runs.filter(F.col("system_name").isNotNull() & F.col("query_id").isNotNull() & F.col("doc_id").isNotNull()).select(
        *key, "rank", "score", F.xxhash64(*key).alias("hash"))
    shared = checkpointed(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"))
    order = [F.col("score").desc_nulls_last(), F.col("rank").asc_nulls_last()]
    candidates = rows.join(shared, "hash", "left_semi").drop("hash")
    return number_rows(candidates, key, order, "occurrence").filter(F.col("occurrence") > 1).select(
        *key, "rank", "score", "occurrence"
    )


def list_counts(runs: DataFrame) -> DataFrame:
    """Rows per (file, system, topic), NULL keys included.

    One partial aggregate over the run rows; every completeness and topic
    check can then read this table, whose size is files times topics, instead
    of the run rows.
    """
    return runs.groupBy("file_name", *LIST_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def doc_counts(runs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows per (system, topic), repeats and invalid numbers included."""
    counts = counts if counts is not None else list_counts(runs)
    return (
        counts.filter(F.col("system_name").isNotNull() & F.col("query_id").isNotNull())
        .groupBy(*LIST_KEY)
        .agg(F.sum("rows").cast("bigint").alias("doc_count"))
    )


def short_lists(counts: DataFrame, doc_threshold: int = DEFAULT_DOC_THRESHOLD) -> DataFrame:
    """Lists holding fewer than ``doc_threshold`` rows."""
    return counts.filter(F.col("doc_count") < doc_threshold)


def incomplete_runs(counts: DataFrame, topics: DataFrame,
                    doc_threshold: int = DEFAULT_DOC_THRESHOLD) -> DataFrame:
    """Systems with an expected topic missing or shorter than the threshold.

    For each system, a missing expected topic counts as 0 documents and
    topics outside the expected set are ignored.  Rather than pairing every
    system with every topic, answered expected topics are aggregated per
    system and the missing ones are added arithmetically from the number of
    expected topics (a scalar taken from the judgments).
    """
    expected = topics.select("query_id").distinct()
    n_expected = expected.count()
    flagged = counts.join(expected.withColumn("_expected", F.lit(True)), "query_id", "left")
    is_expected = F.coalesce(F.col("_expected"), F.lit(False))
    per_system = flagged.groupBy("system_name").agg(
        F.count_if(is_expected).alias("answered"),
        F.sum(F.when(is_expected, F.col("doc_count")).otherwise(0)).alias("docs"),
        F.min(F.when(is_expected, F.col("doc_count"))).alias("min_answered"),
        F.count_if(is_expected & (F.col("doc_count") < doc_threshold)).alias("short_answered"),
    )
    missing = F.lit(n_expected) - F.col("answered")
    zero_is_short = F.lit(0 < doc_threshold).cast("bigint")
    out = per_system.select(
        "system_name",
        F.try_divide(F.col("docs").cast("double"), F.lit(n_expected)).alias("avg_docs"),
        F.when(missing > 0, F.lit(0)).otherwise(F.col("min_answered")).cast("bigint").alias("min_docs"),
        (F.col("short_answered") + missing * zero_is_short).cast("bigint").alias("topics_missing_docs"),
    )
    return out.filter(F.col("topics_missing_docs") > 0)


def unknown_topics(runs: DataFrame, topics: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Run topics outside the expected set, with row and file counts."""
    counts = counts if counts is not None else list_counts(runs)
    expected = topics.select("query_id").distinct()
    return (
        counts.filter(F.col("query_id").isNotNull())
        .join(expected, "query_id", "left_anti")
        .groupBy("query_id")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.countDistinct("file_name").cast("bigint").alias("files"))
    )


def drop_noisy_runs(runs: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Remove every row of a reported system (and rows without a system)."""
    return runs.filter(F.col("system_name").isNotNull()).join(
        incomplete.select("system_name"), "system_name", "left_anti"
    ).select(*runs.columns)


def malformed_topics(runs: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Rows whose topic is NULL or does not match ``pattern`` in full."""
    return runs.filter(~F.coalesce(full_match(F.col("query_id"), pattern), F.lit(False)))


def inspect_runs(runs: DataFrame, doc_threshold: int = DEFAULT_DOC_THRESHOLD,
                 pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Per file and topic: row count, short-list flag, malformed-topic flag."""
    counts = runs.groupBy("file_name", "query_id").agg(F.count(F.lit(1)).cast("bigint").alias("doc_count"))
    return counts.select(
        "file_name", "query_id", "doc_count",
        (F.col("doc_count") < doc_threshold).alias("short"),
        (~F.coalesce(full_match(F.col("query_id"), pattern), F.lit(False))).alias("malformed"),
    )


def relevance_distribution(judged: DataFrame) -> DataFrame:
    """Run rows per grade, unjudged rows counting as grade 0."""
    return judged.groupBy("relevance").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def relevant_retrieved(judged: DataFrame) -> DataFrame:
    """Summed grades and hit count of every list."""
    return judged.groupBy(*LIST_KEY).agg(
        F.sum("relevance").cast("bigint").alias("relevance_sum"),
        F.count_if(F.col("relevance") > 0).cast("bigint").alias("hits"),
    )


def _offenders(df: DataFrame, column: str) -> list[str]:
    """Every distinct id a check reports, sorted: they are named in full."""
    return df.agg(F.array_sort(F.collect_set(column))).collect()[0][0]


def repaired_system_count(runs: DataFrame, lines: DataFrame, topics: DataFrame, backup_map: DataFrame,
                          doc_threshold: int = DEFAULT_DOC_THRESHOLD) -> int:
    """Systems a repair of the submitted runs should end with.

    The complete submitted systems together with the systems held by the
    backups that the incomplete ones map to, each counted once (a shared
    backup, or a backup holding an already kept system, adds nothing).
    """
    counts = checkpointed(doc_counts(runs))
    noisy = checkpointed(incomplete_runs(counts, topics, doc_threshold).select("system_name"))
    complete = counts.select("system_name").distinct().join(noisy, "system_name", "left_anti")
    paths = backup_map.join(noisy, "system_name", "left_semi").select(F.col("backup_path").alias("file_name"))
    backup_systems = read_run(lines.join(paths, "file_name", "left_semi"), None).select("system_name")
    return complete.union(backup_systems.filter(F.col("system_name").isNotNull())).distinct().count()


def replace_noisy_runs(runs: DataFrame, lines: DataFrame, topics: DataFrame, backup_map: DataFrame,
                       doc_threshold: int = DEFAULT_DOC_THRESHOLD) -> DataFrame:
    """Swap each incomplete system for its configured backup run.

    ``runs`` are the loaded submissions and ``lines`` the raw line table that
    holds the backup files (only the named files are scanned).  In order:
    unknown topics fail; with no incomplete system the input is returned; an
    incomplete system without a mapping fails; incomplete systems are
    dropped; every needed backup must exist, be non-empty, hold exactly one
    system and only expected topics; a backup whose system is already kept
    or added is skipped; any other must be complete, and is appended once
    under its own system name.  The checks read one per-list count table and the
    parsed backups, both written once; the returned table only filters and joins ``runs`` and those backups.
    """
    counts = checkpointed(list_counts(runs))
    bad = _offenders(unknown_topics(runs, topics, counts), "query_id")
    if bad:
        raise ValueError(f"runs hold topics the judgments do not know: {bad}")
    noisy = checkpointed(incomplete_runs(doc_counts(runs, counts), topics, doc_threshold).select("system_name"))
    if not noisy.limit(1).collect():
        return runs
    unmapped = _offenders(noisy.join(backup_map, "system_name", "left_anti"), "system_name")
    if unmapped:
        raise ValueError(f"incomplete systems without a backup: {unmapped}")
    needed = backup_map.join(noisy, "system_name", "left_semi").select("backup_path").distinct()
    named = lines.join(needed.withColumnRenamed("backup_path", "file_name"), "file_name", "left_semi")
    backups = checkpointed(read_run(named, None))
    status = sorted(_backup_status(needed, named, backups, topics, doc_threshold).collect(),
                    key=lambda r: r["backup_path"])
    for r in status:
        if not r["present"]:
            raise FileNotFoundError(f"backup run {r['backup_path']!r} does not exist")
        if r["rows_loaded"] == 0:
            raise ValueError(f"backup run {r['backup_path']!r} is empty")
        if r["systems"] != 1:
            raise ValueError(f"backup run {r['backup_path']!r} holds {r['systems']} systems, expected 1")
        if r["unknown_topics"] > 0:
            raise ValueError(f"backup run {r['backup_path']!r} holds topics the judgments do not know")
    backup_systems = runs.sparkSession.createDataFrame([(r["system"],) for r in status], "system_name string")
    kept_counts = counts.filter(F.col("system_name").isNotNull()).join(noisy, "system_name", "left_anti")
    kept_systems = {x[0] for x in kept_counts.join(backup_systems, "system_name", "left_semi")
                    .select("system_name").distinct().collect()}
    added: set[str] = set()
    take: list[str] = []
    for r in status:
        if r["system"] in kept_systems or r["system"] in added:
            continue
        if r["short_topics"] > 0:
            raise ValueError(f"backup run {r['backup_path']!r} is itself incomplete")
        added.add(r["system"])
        take.append(r["backup_path"])
    kept = runs.join(noisy, "system_name", "left_anti").select(*runs.columns)
    if not take:
        return kept
    chosen = runs.sparkSession.createDataFrame([(p,) for p in take], "file_name string")
    appended = backups.join(F.broadcast(chosen), "file_name", "left_semi").select(*runs.columns)
    return kept.unionByName(appended)


def _backup_status(needed: DataFrame, named: DataFrame, backups: DataFrame, topics: DataFrame,
                   doc_threshold: int) -> DataFrame:
    """Per needed backup: presence, rows, systems, unknown-topic rows, short topics."""
    expected = topics.select("query_id").distinct()
    exists = named.select("file_name").distinct().withColumn("present", F.lit(True))
    present = backups.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.countDistinct("system_name").alias("systems"),
        F.min("system_name").alias("system"),
    )
    unknown = backups.join(expected, "query_id", "left_anti").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("unknown_topics")
    )
    counts = backups.filter(F.col("query_id").isNotNull()).groupBy("file_name", "query_id").agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    n_expected = F.lit(expected.count()).alias("n_expected")
    answered = counts.join(expected, "query_id", "left_semi").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(F.col("doc_count") < doc_threshold).alias("short_answered"),
    )
    zero_is_short = F.lit(0 < doc_threshold).cast("bigint")
    return (
        needed.join(exists, needed.backup_path == exists.file_name, "left").drop("file_name")
        .join(present, needed.backup_path == present.file_name, "left").drop("file_name")
        .join(unknown, needed.backup_path == unknown.file_name, "left").drop("file_name")
        .join(answered, needed.backup_path == answered.file_name, "left").drop("file_name")
        .withColumn("n_expected", n_expected)
        .select(
            "backup_path", F.coalesce("present", F.lit(False)).alias("present"),
            F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), "systems", "system",
            F.coalesce("unknown_topics", F.lit(0)).alias("unknown_topics"),
            (F.coalesce("short_answered", F.lit(0))
             + (F.col("n_expected") - F.coalesce("answered", F.lit(0))) * zero_is_short).alias("short_topics"),
        )
    )


def validate_final_runs(runs: DataFrame, topics: DataFrame, expected_system_count: int,
                        doc_threshold: int = DEFAULT_DOC_THRESHOLD, raise_on_failure: bool = True) -> DataFrame:
    """Final gate: no unknown topic, no incomplete system, exact system count.

    Returns three rows (check, passed, detail) in check order.  With
    ``raise_on_failure`` the first failing check raises ``ValueError``.  All
    three checks read one per-list count table, written once.
    """
    spark = runs.sparkSession
    counts = checkpointed(list_counts(runs))
    unknown = _offenders(unknown_topics(runs, topics, counts), "query_id")
    rows = [("unknown_topics", not unknown,
             "no unknown topic" if not unknown else "unknown topics: " + ", ".join(unknown))]
    if raise_on_failure and unknown:
        raise ValueError(rows[0][2])
    noisy = _offenders(incomplete_runs(doc_counts(runs, counts), topics, doc_threshold), "system_name")
    rows.append(("incomplete_systems", not noisy,
                 "no incomplete system" if not noisy else "incomplete systems: " + ", ".join(noisy)))
    if raise_on_failure and noisy:
        raise ValueError(rows[1][2])
    n = counts.agg(F.countDistinct("system_name")).collect()[0][0]
    ok = n == expected_system_count
    rows.append(("system_count", ok, f"{n} systems, expected {expected_system_count}"))
    if raise_on_failure and not ok:
        raise ValueError(rows[2][2])
    return spark.createDataFrame(rows, "check string, passed boolean, detail string")
