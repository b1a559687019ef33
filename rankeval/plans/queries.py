"""Named queries over a campaign stored as line tables in a folder.

Every function takes ``(spark, folder)``, reads ``run_lines``,
``qrel_lines`` and ``backup_map`` from ``folder`` and returns a DataFrame;
parameters keep their documented defaults.  Jobs that write files put them in
a new folder under the session's output root (``spark.rankeval.output.dir``, else
``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.operators import metrics as met
from rankeval.operators import pooling as pool
from rankeval.operators import ranking as rk
from rankeval.operators import relevance as rel
from rankeval.operators import reports as rep
from rankeval.operators import significance as sig
from rankeval.operators import stability as stab
from rankeval.operators import validation as val
from rankeval.plans import pipelines as pipe
from rankeval.plans.campaign import Campaign
from rankeval.sources import runs as src
from rankeval.sources.qrels import MAIN_JUDGMENTS
from rankeval.sources.sinks import new_output_folder

ALL_FOLDERS = None


def _campaign(spark: SparkSession, folder: str) -> Campaign:
    return Campaign.from_tables(spark, folder)


def _ranked(spark, folder) -> DataFrame:
    c = _campaign(spark, folder)
    return rk.rerank_by_score(c.valid_runs())


def _judged(spark, folder) -> DataFrame:
    c = _campaign(spark, folder)
    return rel.attach_relevance(rk.rerank_by_score(c.valid_runs()), c.qrels())


def _graded(spark, folder) -> DataFrame:
    """Valid run rows with their grade, without ranks (for sums and counts)."""
    c = _campaign(spark, folder)
    return rel.attach_relevance(c.valid_runs().select("system_name", "query_id", "doc_id", "score"), c.qrels())


def _scores(spark, folder, *labels: str) -> DataFrame:
    """Per-topic scores: of the given metric labels at any depth, or of all 15 default ones."""
    campaign = _campaign(spark, folder)
    if not labels:
        return campaign.scores()
    depths = {met.parse_label(label)[1] for label in labels}
    return campaign.scores(sorted(depths)).filter(met.label_column().isin(*labels))


def _shared_scores(spark, folder, *labels: str) -> DataFrame:
    """Per-topic scores checkpointed once for queries that read them in several branches."""
    return checkpointed(_scores(spark, folder, *labels))


def _means(spark, folder, *labels: str) -> DataFrame:
    return met.system_means(_scores(spark, folder, *labels))


def _shared_means(spark, folder, *labels: str) -> DataFrame:
    """System means checkpointed once for the correlation queries."""
    return checkpointed(_means(spark, folder, *labels))


# Sources -------------------------------------------------------------------

def read_run(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the submitted run files (folder prefix 'runs/')."""
    return src.read_run(_campaign(spark, folder).run_lines, src.RUN_FOLDER)


def load_runs(spark, folder):
    """All submitted run files as one table; fails when nothing loads."""
    return _campaign(spark, folder).loaded_runs()


def read_qrels(spark, folder):
    """Parsed judgment lines of both judgment files."""
    return _campaign(spark, folder).raw_qrels()


def load_report(spark, folder):
    """Per run file in every folder: rows loaded, skipped, invalid numbers."""
    return src.load_report(_campaign(spark, folder).run_lines)


def load_backup_run(spark, folder):
    """Status of every backup file the replacement map names."""
    c = _campaign(spark, folder)
    return src.load_backup_run(c.run_lines, c.backup_map)


def coerce_run(spark, folder):
    """Submitted run rows with rank and score typed, invalid text as NULL."""
    return src.coerce_run(_campaign(spark, folder).run_lines, src.RUN_FOLDER)


def drop_invalid_rows(spark, folder):
    """Submitted run rows with all five fields valid."""
    return _campaign(spark, folder).valid_runs()


# Judgments -----------------------------------------------------------------

def normalize_qrels(spark, folder):
    """One highest grade per judged (topic, document)."""
    return _campaign(spark, folder).qrels()


def binarize_relevance(spark, folder):
    """Normalized judgments with grades capped at 1."""
    return rel.binarize_relevance(_campaign(spark, folder).qrels())


def expected_topics(spark, folder):
    """Judged topics, with whether each has a relevant document."""
    return rel.expected_topics(_campaign(spark, folder).qrels())


def total_relevant(spark, folder):
    """R, the relevant judged documents per topic."""
    return rel.total_relevant(_campaign(spark, folder).qrels())


def attach_relevance(spark, folder):
    """Score-ranked valid runs with their judged grade (0 when unjudged)."""
    return _judged(spark, folder)


# Ordering ------------------------------------------------------------------

def rerank_by_score(spark, folder):
    """Valid runs renumbered 1..n by descending score per list."""
    return _ranked(spark, folder)


def renumber_ranks(spark, folder):
    """Valid runs renumbered 1..n in submitted order per list."""
    c = _campaign(spark, folder)
    return rk.renumber_ranks(c.valid_runs())


def top_k(spark, folder, k: int = 10):
    """The k best-scored rows of every list."""
    c = _campaign(spark, folder)
    return rk.rerank_by_score(c.valid_runs(), max_rank=k)


def sort_runs(spark, folder):
    """Score-ranked runs with their position in canonical order."""
    return rk.sort_runs(_ranked(spark, folder))


def topic_preview(spark, folder, topic: str = "401", n: int = 10):
    """First n judged rows of one topic by system and rank."""
    return rk.topic_preview(_judged(spark, folder), topic, n)


# Metrics -------------------------------------------------------------------

def precision_at_k(spark, folder):
    """P@k per list at depths 1, 10, 50, 500, 1000."""
    c = _campaign(spark, folder)
    return met.precision_at_k(c.valid_runs(), c.qrels())


def gain_precision_at_k(spark, folder):
    """Summed raw grades in the top k over k, per list and depth."""
    c = _campaign(spark, folder)
    return met.gain_precision_at_k(c.valid_runs(), c.qrels())


def average_precision_at_k(spark, folder):
    """AP@k (over all relevant documents of the topic) per list and depth."""
    c = _campaign(spark, folder)
    return met.average_precision_at_k(c.valid_runs(), c.qrels())


def average_precision_retrieved(spark, folder):
    """AP over the whole list divided by relevant documents retrieved."""
    c = _campaign(spark, folder)
    return met.average_precision_retrieved(c.valid_runs(), c.qrels())


def dcg_at_k(spark, folder):
    """Binarized DCG@k per list and depth."""
    c = _campaign(spark, folder)
    return met.dcg_at_k(c.valid_runs(), c.qrels())


def ndcg_at_k(spark, folder):
    """nDCG@k per list and depth."""
    c = _campaign(spark, folder)
    return met.ndcg_at_k(c.valid_runs(), c.qrels())


def topic_scores(spark, folder):
    """All 15 per-topic metrics in one long table."""
    return _scores(spark, folder)


def system_means(spark, folder):
    """Mean of every metric over each system's answered topics."""
    return _means(spark, folder)


def topic_means(spark, folder):
    """Mean of every metric over systems per topic."""
    return met.topic_means(_scores(spark, folder))


def leaderboard(spark, folder, label: str = "MAP@1000", limit: int | None = None):
    """Systems ranked by their mean on one metric."""
    return rk.leaderboard(rep.metric_scores(_means(spark, folder, label), label), limit)


def best_map_system(spark, folder):
    """Systems ranked by MAP@1000, best first."""
    return leaderboard(spark, folder, "MAP@1000")


def sample_scores(spark, folder, n: int = 20, seed: int = 42):
    """A repeatable sample of n per-topic score rows."""
    return rk.sample_rows(_scores(spark, folder), ["system_name", "query_id", "metric", "k"], n, seed)


# Validation ----------------------------------------------------------------

def null_profile(spark, folder):
    """Rows and NULLs per run column of the submitted runs."""
    return val.null_profile(read_run(spark, folder))


def rank_start_check(spark, folder):
    """Lists per smallest submitted rank."""
    return val.rank_start_check(_campaign(spark, folder).valid_runs())


def find_duplicates(spark, folder):
    """Repeated documents within a list, after the first."""
    return val.find_duplicates(checkpointed(load_runs(spark, folder)))


def doc_counts(spark, folder):
    """Rows per (system, topic) of the loaded runs."""
    return val.doc_counts(load_runs(spark, folder))


def short_lists(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD):
    """Lists below the completeness threshold."""
    return val.short_lists(doc_counts(spark, folder), doc_threshold)


def incomplete_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD):
    """Systems with an expected topic missing or short."""
    c = _campaign(spark, folder)
    return val.incomplete_runs(val.doc_counts(c.loaded_runs()), rel.expected_topics(c.qrels()), doc_threshold)


def unknown_topics(spark, folder):
    """Run topics (all folders) that the judgments do not know."""
    c = _campaign(spark, folder)
    return val.unknown_topics(c.runs(ALL_FOLDERS), rel.expected_topics(c.qrels()))


def drop_noisy_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD):
    """Loaded runs without the incomplete systems."""
    c = _campaign(spark, folder)
    loaded = c.loaded_runs()
    noisy = val.incomplete_runs(val.doc_counts(loaded), rel.expected_topics(c.qrels()), doc_threshold)
    return val.drop_noisy_runs(loaded, noisy)


def replace_noisy_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD):
    """Loaded runs with incomplete systems swapped for their backups."""
    c = _campaign(spark, folder)
    return val.replace_noisy_runs(checkpointed(c.loaded_runs()), c.run_lines, checkpointed(rel.expected_topics(c.qrels())),
                                  c.backup_map, doc_threshold)


def malformed_topics(spark, folder):
    """Run rows of every folder whose topic id is malformed."""
    return val.malformed_topics(_campaign(spark, folder).runs(ALL_FOLDERS))


def inspect_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD):
    """Per file and topic counts with short and malformed flags."""
    return val.inspect_runs(_campaign(spark, folder).runs(ALL_FOLDERS), doc_threshold)


def relevance_distribution(spark, folder):
    """Judged run rows per grade."""
    return val.relevance_distribution(_graded(spark, folder))


def relevant_retrieved(spark, folder):
    """Summed grades and hits per list."""
    return val.relevant_retrieved(_graded(spark, folder))


# Reports -------------------------------------------------------------------

def score_matrix(spark, folder, label: str = "MAP@1000"):
    """Topics x systems of one metric with Overall margins (long form)."""
    return rep.score_matrix(_shared_scores(spark, folder, label), label)


def metric_scores(spark, folder, label: str = "MAP@10"):
    """One mean per system for a metric label."""
    return rep.metric_scores(_means(spark, folder, label), label)


def per_topic_scores(spark, folder, label: str = "MAP@1000"):
    """Per-topic values of one metric."""
    return rep.per_topic_scores(_scores(spark, folder, label), label)


def metric_comparison(spark, folder):
    """Systems by all 15 metric labels, long form."""
    return rep.metric_comparison(_means(spark, folder))


def same_depth_comparison(spark, folder, k: int = 10):
    """P, MAP and nDCG at one depth per system with an Overall row."""
    return rep.same_depth_comparison(_means(spark, folder, *met.all_labels([k])), k)


def depth_summary(spark, folder, family: str = "MAP"):
    """One family's system means at every depth, one row per system."""
    return rep.depth_summary(_means(spark, folder), family)


def combined_scores(spark, folder):
    """Mean P at each depth beside mean whole-list AP per system."""
    c = _campaign(spark, folder)
    means = met.system_means(c.scores())
    return rep.combined_scores(means, met.average_precision_retrieved(c.valid_runs(), c.qrels()))


def approx_pool_size(spark, folder):
    """Approximate distinct documents retrieved per topic."""
    return rep.approx_pool_size(_campaign(spark, folder).valid_runs())


def approx_score_quantiles(spark, folder):
    """Approximate quartiles of each system's per-topic scores."""
    return rep.approx_score_quantiles(_scores(spark, folder))


# Correlation ---------------------------------------------------------------


# Significance --------------------------------------------------------------

def paired_scores(spark, folder):
    """Every system pair aligned on common topics per metric."""
    return sig.paired_scores(_shared_scores(spark, folder))


def paired_t_test(spark, folder):
    """Paired t-test for every system pair and metric."""
    return sig.paired_t_test(_shared_scores(spark, folder))


def wilcoxon_test(spark, folder):
    """Wilcoxon signed-rank test for every system pair and metric."""
    return sig.wilcoxon_test(_shared_scores(spark, folder))


def pairwise_significance(spark, folder, alpha: float = sig.DEFAULT_ALPHA):
    """Both tests, rounded, with significance flags."""
    return sig.pairwise_significance(sig.pairwise_tests(_shared_scores(spark, folder)), alpha)


def significant_pairs(spark, folder, test: str = "t", label: str = "MAP@1000"):
    """Pairs flagged by one test for one metric."""
    return sig.significant_pairs(sig.pairwise_significance(sig.pairwise_tests(_shared_scores(spark, folder, label))), test, label)


def significance_summary(spark, folder):
    """Per label: pairs tested and flagged by each test."""
    return sig.significance_summary(pairwise_significance(spark, folder))


def p_value_matrix(spark, folder, label: str = "MAP@1000"):
    """Symmetric p-value matrix of one metric."""
    scores = _shared_scores(spark, folder, label)
    return sig.p_value_matrix(sig.pairwise_significance(sig.pairwise_tests(scores)), scores, label)


def bonferroni_significance(spark, folder, label: str = "MAP@1000", alpha: float = sig.DEFAULT_ALPHA):
    """Bonferroni-corrected tests of one metric."""
    return sig.bonferroni_significance(sig.pairwise_tests(_shared_scores(spark, folder, label)), label, alpha)


def bonferroni_summary(spark, folder, label: str = "MAP@1000", alpha: float = sig.DEFAULT_ALPHA):
    """Counts and percentages of Bonferroni-flagged pairs."""
    return sig.bonferroni_summary(bonferroni_significance(spark, folder, label, alpha), label, alpha)


def test_system_pairs(spark, folder, pairs=None, label: str = "MAP@1000", alpha: float = sig.DEFAULT_ALPHA):
    """Chosen system pairs on one metric; by default the best system against each other one."""
    scores = _shared_scores(spark, folder, label)
    if pairs is None:
        board = rk.leaderboard(rep.metric_scores(met.system_means(scores), label)).orderBy("place").select("system_name")
        first, *others = [r[0] for r in board.collect()]
        pairs = [(first, other) for other in others]
    return sig.test_system_pairs(scores, pairs, label, alpha)


# Systems and topics together --------------------------------------------------

def fuse_runs(spark, folder):
    """One ranking per topic fused from all systems; also writes its scores beside the systems'."""
    return pipe.fuse_and_score(_campaign(spark, folder), new_output_folder(spark, "fuse_runs")).ranking


def assessment_pool(spark, folder, k: int = pool.DEFAULT_POOL_DEPTH):
    """Unjudged documents among any system's first k, per topic."""
    c = _campaign(spark, folder)
    return pool.assessment_pool(c.valid_runs(), c.qrels(), k)


def pool_overlap(spark, folder, k: int = 10):
    """Documents that each two systems share among their k best, per topic."""
    return pool.pool_overlap(_campaign(spark, folder).valid_runs(), k)


def recall_precision_curve(spark, folder):
    """Interpolated precision of each system at 11 recall levels."""
    c = _campaign(spark, folder)
    return met.recall_precision_curve(checkpointed(c.valid_runs()), c.qrels())


def scores_at_depths(spark, folder, depths=(5, 20, 100)):
    """P, MAP and nDCG of every list at the named depths."""
    c = _campaign(spark, folder)
    return met.scores_at_depths(c.valid_runs(), c.qrels(), depths)


def leaderboard_stability(spark, folder, label: str = "MAP@1000"):
    """Best and worst place of each system with any one topic left out."""
    return stab.leaderboard_stability(_shared_scores(spark, folder, label))


def rejudgment_impact(spark, folder, label: str = "MAP@1000"):
    """Means and places under the first judgments and under all of them."""
    c = _campaign(spark, folder)
    main = rel.normalize_qrels(c.raw_qrels().filter(F.col("file_name") == MAIN_JUDGMENTS))
    return stab.rejudgment_impact(c.valid_runs(), main, c.qrels(), label)


def topic_difficulty_report(spark, folder, label: str = "MAP@1000"):
    """Topics from hardest to easiest, with the spread between systems."""
    return stab.topic_difficulty_report(_scores(spark, folder, label), _campaign(spark, folder).qrels())


def representative_topics(spark, folder, label: str = "MAP@1000", size: int = 10):
    """The few topics that together rank the systems most like all topics do."""
    return stab.representative_topics(_scores(spark, folder, label), size)


# Judgments under study ---------------------------------------------------------

def judgment_agreement(spark, folder):
    """Agreement of the later judgments with the first ones, per topic; also writes the changed grades."""
    return pipe.compare_judgments(_campaign(spark, folder), new_output_folder(spark, "judgment_agreement"))


def predict_relevance(spark, folder):
    """Chance of relevance of every retrieved document; also writes the quality reached on judged ones."""
    return pipe.predict_judgments(_campaign(spark, folder), new_output_folder(spark, "predict_relevance"))


# Jobs ----------------------------------------------------------------------

def clean_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD,
               expected_system_count: int | None = None):
    """Load, profile, repair, validate and export the submitted runs."""
    out = new_output_folder(spark, "clean_runs")
    return pipe.clean_runs(_campaign(spark, folder), expected_system_count, out, doc_threshold).runs


def export_runs(spark, folder):
    """Clean runs as exported (header CSV and Parquet, time-stamped)."""
    return clean_runs(spark, folder)


def evaluate_repaired_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD,
                           expected_system_count: int | None = None):
    """All 15 per-topic metrics over the repaired runs."""
    out = new_output_folder(spark, "evaluate_repaired_runs")
    return pipe.evaluate_repaired_runs(_campaign(spark, folder), expected_system_count, out, doc_threshold)


def evaluate_runs(spark, folder):
    """Score every list and write matrices and summaries; returns the scores."""
    return pipe.evaluate_runs(_campaign(spark, folder), new_output_folder(spark, "evaluate_runs")).scores


def correlation_study(spark, folder):
    """All correlation tables; returns the same-depth table."""
    return pipe.correlation_study(_campaign(spark, folder), new_output_folder(spark, "correlation_study"))


def significance_study(spark, folder):
    """All significance tables; returns the pairwise table over 15 metrics."""
    return pipe.significance_study(_campaign(spark, folder), new_output_folder(spark, "significance_study")).pairwise


def export_results(spark, folder):
    """Write every evaluation and test table; one row per file written."""
    return pipe.export_results(_campaign(spark, folder), new_output_folder(spark, "export_results"))


def ingest_run_files(spark, folder):
    """Typed run table of every file, written partitioned by file."""
    target = new_output_folder(spark, "ingest_run_files") + "/runs_table"
    return pipe.ingest_run_files(_campaign(spark, folder).run_lines, target)


def validate_final_runs(spark, folder, doc_threshold: int = val.DEFAULT_DOC_THRESHOLD,
                        expected_system_count: int | None = None):
    """The final gate over the repaired runs (raises on the first failure)."""
    c = _campaign(spark, folder)
    topics, loaded = checkpointed(rel.expected_topics(c.qrels())), checkpointed(c.loaded_runs())
    count = expected_system_count
    if count is None:
        count = val.repaired_system_count(loaded, c.run_lines, topics, c.backup_map, doc_threshold)
    repaired = val.replace_noisy_runs(loaded, c.run_lines, topics, c.backup_map, doc_threshold)
    return val.validate_final_runs(repaired, topics, count, doc_threshold)


def quarantine_run_lines(spark, folder):
    """Rejected lines of all run files with their reason; the usable rows are written as a typed table."""
    return pipe.quarantine_run_lines(_campaign(spark, folder).run_lines, new_output_folder(spark, "quarantine_run_lines"))[1]
