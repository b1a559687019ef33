"""End-to-end jobs: clean, evaluate, correlate, test, export, ingest.

Each job reads a :class:`Campaign`, writes its tables under an output folder
given by the caller and returns its main table.  Tables that several later
steps reuse (the per-topic scores, the pairwise tests) are written once and
read back, which cuts their lineage: a lost executor recomputes from the
written table, not from the raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankeval.functions.lineage import Scratch, checkpointed
from rankeval.operators.correlation import (
    all_metric_correlation,
    correlation_delta,
    cross_metric_matrix,
    depth_correlation,
    same_depth_correlation,
)
from rankeval.operators.judging import judged_twice, judgment_agreement
from rankeval.operators.metrics import (
    DEFAULT_DEPTHS,
    METRIC_FAMILIES,
    all_labels,
    score_ranked,
    system_means,
    topic_means,
    topic_scores,
)
from rankeval.operators.pooling import fuse_runs
from rankeval.operators.prediction import predict_relevance, prediction_quality
from rankeval.operators.ranking import drop_invalid_rows, rerank_by_score
from rankeval.operators.relevance import expected_topics, normalize_qrels
from rankeval.operators.reports import depth_summary, per_topic_scores, score_matrix
from rankeval.operators.significance import (
    DEFAULT_ALPHA,
    bonferroni_significance,
    bonferroni_summary,
    p_value_matrix,
    pairwise_significance,
    pairwise_tests,
    significance_summary,
)
from rankeval.operators.validation import (
    DEFAULT_DOC_THRESHOLD,
    doc_counts,
    find_duplicates,
    incomplete_runs,
    null_profile,
    repaired_system_count,
    replace_noisy_runs,
    validate_final_runs,
)
from rankeval.plans.campaign import Campaign
from rankeval.sources.qrels import ADDED_JUDGMENTS, MAIN_JUDGMENTS
from rankeval.sources.runs import RUN_COLUMNS, judge_run_lines, read_run
from rankeval.sources.sinks import export_runs, file_report, time_stamp, write_csv

CLEAN_COLUMNS = ["system_name", "query_id", "doc_id", "rank", "score"]
FAMILY_FOLDERS = {"P": "PRECISION", "MAP": "MAP", "nDCG": "NDCG"}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class CleanResult:
    runs: DataFrame
    expected_topics: DataFrame
    null_profile: DataFrame
    duplicates: DataFrame
    incomplete_before: DataFrame
    validation: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def clean_runs(campaign: Campaign, expected_system_count: int | None, output_folder: str,
               doc_threshold: int = DEFAULT_DOC_THRESHOLD) -> CleanResult:
    """Load, profile, repair and validate runs, then export the clean table.

    Fails, writing nothing, when the repair or the final gate fails.  Without an expected count,
    :func:`repaired_system_count` gives it.  The
    profile (null counts, duplicates, incomplete systems before repair) is
    written beside the export.  The returned runs are the exported Parquet
    copy read back.
    """
    qrels = campaign.qrels()
    topics = checkpointed(expected_topics(qrels))
    # Parse the run text once; every check, the repair and the export read this table.
    loaded = checkpointed(campaign.loaded_runs())
    profile = null_profile(loaded)
    duplicates = find_duplicates(loaded)
    before = incomplete_runs(doc_counts(loaded), topics, doc_threshold)
    if expected_system_count is None:
        expected_system_count = repaired_system_count(loaded, campaign.run_lines, topics, campaign.backup_map, doc_threshold)
    repaired = replace_noisy_runs(loaded, campaign.run_lines, topics, campaign.backup_map, doc_threshold)
    gate = validate_final_runs(repaired, topics, expected_system_count, doc_threshold)
    stamp = time_stamp()
    paths = export_runs(repaired.select(*CLEAN_COLUMNS), output_folder, stamp)
    base = output_folder.rstrip("/")
    write_csv(profile, f"{base}/profile/null_profile_{stamp}.csv", single_file=True)
    write_csv(duplicates, f"{base}/profile/duplicates_{stamp}.csv")
    write_csv(before, f"{base}/profile/incomplete_before_{stamp}.csv", single_file=True)
    clean = campaign.spark.read.parquet(paths["parquet"])
    return CleanResult(clean, topics, profile, duplicates, before, gate, paths)


def score_runs(runs: DataFrame, qrels: DataFrame, depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """Per-topic P, MAP and nDCG of any run table (invalid rows dropped)."""
    return topic_scores(drop_invalid_rows(runs), qrels, depths)


def evaluate_repaired_runs(campaign: Campaign, expected_system_count: int | None, output_folder: str,
                           doc_threshold: int = DEFAULT_DOC_THRESHOLD,
                           depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """Clean the runs first, then score the repaired table on all metrics."""
    result = clean_runs(campaign, expected_system_count, output_folder, doc_threshold)
    return score_runs(result.runs, campaign.qrels(), depths)


@dataclass
class Evaluation:
    scores: DataFrame
    system_means: DataFrame
    topic_means: DataFrame
    files: DataFrame


def evaluate_runs(campaign: Campaign, output_folder: str, depths: Sequence[int] = DEFAULT_DEPTHS) -> Evaluation:
    """Score every list, then write matrices, summaries and per-topic tables.

    Layout under ``output_folder``: ``scores/`` and ``topic_means/`` (Parquet, long tables) and
    one folder per family (PRECISION, MAP, NDCG) holding ``score_matrix``
    (partitioned by label), ``summary`` and ``per_topic``.
    """
    base = output_folder.rstrip("/")
    scores = materialize(campaign.scores(depths), f"{base}/scores")
    means = system_means(scores)
    topics = materialize(topic_means(scores), f"{base}/topic_means")
    files = export_evaluation(scores, means, base, depths)
    return Evaluation(scores, means, topics, files)


def export_evaluation(scores: DataFrame, means: DataFrame, base: str,
                      depths: Sequence[int] = DEFAULT_DEPTHS) -> DataFrame:
    """Write the evaluation tables as CSV and report rows per file."""
    spark = scores.sparkSession
    systems = sorted(r[0] for r in scores.select("system_name").distinct().collect())
    report = []
    for family in METRIC_FAMILIES:
        folder = f"{base}/{FAMILY_FOLDERS[family]}"
        labels = [f"{family}@{k}" for k in depths]
        matrices = None
        for label in labels:
            m = score_matrix(scores, label).withColumn("label", F.lit(label))
            matrices = m if matrices is None else matrices.unionByName(m)
        wide = (
            matrices.groupBy("label", "row_label")
            .pivot("column_label", systems + ["Overall"])
            .agg(F.first("value"))
            .withColumnRenamed("row_label", "query_id")
        )
        write_csv(wide, f"{folder}/score_matrix", partition_by="label")
        rows = {r[0]: r[1] for r in matrices.groupBy("label").agg(F.countDistinct("row_label")).collect()}
        report += [(FAMILY_FOLDERS[family], "score_matrix", lab, rows.get(lab, 0)) for lab in labels]
        summary = depth_summary(means, family, depths)
        write_csv(summary, f"{folder}/summary", single_file=True)
        report.append((FAMILY_FOLDERS[family], "summary", None, summary.count()))
        per_topic = scores.filter(F.col("metric") == family).select(
            "system_name", "query_id", F.concat(F.col("metric"), F.lit("@"), F.col("k").cast("string")).alias("label"), "value"
        )
        write_csv(per_topic, f"{folder}/per_topic", partition_by="label")
        counts = {r[0]: r[1] for r in per_topic.groupBy("label").count().collect()}
        report += [(FAMILY_FOLDERS[family], "per_topic", lab, counts.get(lab, 0)) for lab in labels]
    return file_report(spark, report)


def correlation_study(campaign: Campaign, output_folder: str, scores: DataFrame | None = None) -> DataFrame:
    """How alike the 15 metrics rank systems; returns the same-depth table.

    Also writes cross-metric matrices (both methods), depth correlation per
    family, the all-metric matrices and the Spearman-minus-Kendall deltas.
    """
    base = output_folder.rstrip("/")
    scores = scores if scores is not None else materialize(campaign.scores(), f"{base}/scores")
    means = materialize(system_means(scores), f"{base}/system_means")
    same = same_depth_correlation(means)
    write_csv(same, f"{base}/CORRELATION/same_depth", single_file=True)
    for method in ("spearman", "kendall"):
        write_csv(cross_metric_matrix(means, method=method), f"{base}/CORRELATION/cross_metric_{method}", single_file=True)
    for family in METRIC_FAMILIES:
        write_csv(depth_correlation(means, family), f"{base}/CORRELATION/depth_{family}", single_file=True)
    everything = materialize(all_metric_correlation(means), f"{base}/CORRELATION/all_metric")
    write_csv(correlation_delta(everything), f"{base}/CORRELATION/delta", single_file=True)
    return same


@dataclass
class SignificanceResult:
    pairwise: DataFrame
    summary: DataFrame
    bonferroni: DataFrame
    bonferroni_summary: DataFrame
    p_values: DataFrame
    files: DataFrame


def significance_study(campaign: Campaign, output_folder: str, alpha: float = DEFAULT_ALPHA,
                       label: str = "MAP@1000", scores: DataFrame | None = None) -> SignificanceResult:
    """Test all system pairs on all 15 metrics once, then summarize and correct.

    Writes the pairwise table of ``label``, the 15-row summary, the
    Bonferroni table and summary of ``label`` and its p-value matrix.
    """
    base = output_folder.rstrip("/")
    scores = scores if scores is not None else materialize(campaign.scores(), f"{base}/scores")
    tests = materialize(pairwise_tests(scores), f"{base}/SIGNIFICANCE/tests")
    pairwise = pairwise_significance(tests, alpha)
    summary = significance_summary(pairwise, all_labels())
    corrected = bonferroni_significance(tests, label, alpha)
    corrected_summary = bonferroni_summary(corrected, label, alpha)
    p_values = p_value_matrix(pairwise, scores, label)
    folder = f"{base}/SIGNIFICANCE"
    metric, k = label.split("@")
    chosen = pairwise.filter((F.col("metric") == metric) & (F.col("k") == int(k)))
    # Tables of system pairs grow with the square of the number of systems, so many tasks write them.
    write_csv(chosen, f"{folder}/pairwise")
    write_csv(summary, f"{folder}/test_summary", single_file=True)
    write_csv(corrected, f"{folder}/bonferroni")
    write_csv(corrected_summary, f"{folder}/bonferroni_summary", single_file=True)
    write_csv(p_values, f"{folder}/p_value_matrix")
    files = file_report(campaign.spark, [
        ("SIGNIFICANCE", "pairwise", label, chosen.count()),
        ("SIGNIFICANCE", "test_summary", None, summary.count()),
        ("SIGNIFICANCE", "bonferroni", label, corrected.count()),
        ("SIGNIFICANCE", "bonferroni_summary", label, corrected_summary.count()),
        ("SIGNIFICANCE", "p_value_matrix", label, p_values.count()),
    ])
    return SignificanceResult(pairwise, summary, corrected, corrected_summary, p_values, files)


@dataclass
class Fusion:
    ranking: DataFrame
    scores: DataFrame
    means: DataFrame


def fuse_and_score(campaign: Campaign, output_folder: str, depths: Sequence[int] = DEFAULT_DEPTHS) -> Fusion:
    """Fuse all submitted systems into one ranking per topic and set it beside them.

    Writes the fused ranking, its per-topic scores and ``means``: the fused ranking's mean for every
    metric and depth beside those of the systems.  ``fused`` marks its rows, which have no system name.
    """
    base = output_folder.rstrip("/")
    depths = sorted(set(depths))
    qrels = checkpointed(campaign.qrels())
    # Every list is put in order once; fusing and scoring both use those ranks.
    ranked = rerank_by_score(campaign.valid_runs())
    ranking = materialize(fuse_runs(ranked), f"{base}/FUSION/ranking")

    def scored(lists: DataFrame) -> DataFrame:
        return score_ranked(lists.filter(F.col("rank") <= depths[-1]), qrels, depths, METRIC_FAMILIES)

    scores = materialize(scored(ranking.withColumn("system_name", F.lit(""))).drop("system_name"), f"{base}/FUSION/scores")
    own = scores.groupBy("metric", "k").agg(F.avg("value").alias("value")).select(
        F.lit(True).alias("fused"), F.lit(None).cast("string").alias("system_name"), "metric", "k", "value")
    means = own.unionByName(system_means(scored(ranked)).withColumn("fused", F.lit(False)))
    return Fusion(ranking, scores, materialize(means, f"{base}/FUSION/means"))


def quarantine_run_lines(lines: DataFrame, output_folder: str) -> tuple[DataFrame, DataFrame]:
    """Split the lines of run files into a typed table of usable rows and one of rejected lines.

    Returns both tables as written under ``output_folder``.  Rejected lines keep their text and have a reason;
    blank lines are in neither table.  The lines are parsed once.
    """
    base = output_folder.rstrip("/")
    with Scratch(lines.sparkSession) as scratch:
        judged = scratch.keep(judge_run_lines(lines))
        usable = materialize(judged.filter("reason IS NULL").select(*RUN_COLUMNS), f"{base}/usable")
        rejected = materialize(judged.filter("reason IS NOT NULL").select("line_id", "file_name", "line", "reason"), f"{base}/rejected")
    return usable, rejected


def compare_judgments(campaign: Campaign, output_folder: str) -> DataFrame:
    """How far the later judgments agree with the first ones, per topic.

    Writes the same figures over all topics (``overall``) and the documents whose grade changed, with both
    grades (``changed``), beside the returned table (``topics``).
    """
    base = output_folder.rstrip("/")
    raw = campaign.raw_qrels()
    first, later = (normalize_qrels(raw.filter(F.col("file_name") == name)) for name in (MAIN_JUDGMENTS, ADDED_JUDGMENTS))
    with Scratch(campaign.spark) as scratch:
        pairs = scratch.keep(judged_twice(first, later))
        materialize(judgment_agreement(pairs), f"{base}/overall")
        materialize(pairs.filter("first <> later"), f"{base}/changed")
        return materialize(judgment_agreement(pairs, "query_id"), f"{base}/topics")


def predict_judgments(campaign: Campaign, output_folder: str) -> DataFrame:
    """Chance of relevance of every retrieved document; the quality reached on judged ones is written to ``quality``."""
    base = output_folder.rstrip("/")
    qrels = checkpointed(campaign.qrels())
    predicted = materialize(predict_relevance(rerank_by_score(campaign.valid_runs()), qrels), f"{base}/predictions")
    materialize(prediction_quality(predicted, qrels), f"{base}/quality")
    return predicted


def export_results(campaign: Campaign, output_folder: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Evaluate and test, writing every family's CSV; one row per file written."""
    evaluation = evaluate_runs(campaign, output_folder)
    tests = significance_study(campaign, output_folder, alpha, scores=evaluation.scores)
    return evaluation.files.unionByName(tests.files)


def ingest_run_files(lines: DataFrame, table_path: str) -> DataFrame:
    """Parse run files into a typed table partitioned by file, replacing per file.

    Rows carry ``file_time``.  Each file also gets one marker row, so that a file which
    no longer holds any run row still replaces its earlier rows.  The write uses dynamic partition overwrite on
    ``file_name``: loading a file again replaces exactly that file's rows, and
    a stopped job leaves each file either fully old or fully new, so running
    again gives the same table as one clean run.
    """
    parsed = read_run(lines, None, keep=["file_time"]).withColumn("is_marker", F.lit(False))
    markers = lines.groupBy("file_name").agg(F.max("file_time").alias("file_time")).withColumn("is_marker", F.lit(True))
    (
        parsed.unionByName(markers, allowMissingColumns=True).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(table_path)
    )
    return read_ingested(lines.sparkSession, table_path)


def read_ingested(spark, table_path: str) -> DataFrame:
    """The typed run table written by :func:`ingest_run_files`."""
    schema = ("system_name string, query_id string, doc_id string, rank bigint, score double, "
              "file_time timestamp, is_marker boolean, file_name string")
    return spark.read.schema(schema).parquet(table_path).filter("NOT is_marker").select(
        "file_name", "system_name", "query_id", "doc_id", "rank", "score", "file_time"
    )
