"""Paired significance tests between systems, with topics as observations.

For every metric and every unordered pair of systems (A < B in binary
order), ``d`` is A's topic score minus B's over the topics both answered,
rounded to 12 decimals.  Pairs of systems are formed by a self join on
(metric, k, topic), so the work spreads by topic; each test then needs one
aggregate per (metric, k, system_a, system_b).

* Paired t-test: t = mean(d) / (sd(d)/sqrt(n)), two-sided Student t tail.
* Wilcoxon signed-rank: zeros dropped, |d| ranked with average ranks,
  W = min(W+, W-).  The p-value is exact for n <= 50 without ties or zeros,
  enumerated over all sign flips for at most 13 topics with ties or zeros,
  and normal (tie-corrected, no continuity correction) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankeval.functions.lineage import checkpointed
from rankeval.functions.stats import (
    WILCOXON_EXACT_MAX_N,
    cap_at_one,
    WILCOXON_FLIP_MAX_N,
    normal_two_sided,
    student_t_two_sided,
    wilcoxon_null_table,
)
from rankeval.operators.metrics import TIE_DECIMALS, all_labels, label_column, parse_label

PAIR_KEY = ["metric", "k", "system_a", "system_b"]
DEFAULT_ALPHA = 0.05


def paired_scores(scores: DataFrame) -> DataFrame:
    """Every unordered system pair aligned on the topics both answered."""
    a = scores.select("metric", "k", "query_id", F.col("system_name").alias("system_a"), F.col("value").alias("value_a"))
    b = scores.select("metric", "k", "query_id", F.col("system_name").alias("system_b"), F.col("value").alias("value_b"))
    return (
        a.join(b, ["metric", "k", "query_id"])
        .filter(F.col("system_a") < F.col("system_b"))
        .select("metric", "k", "query_id", "system_a", "system_b", "value_a", "value_b",
                (F.col("value_a") - F.col("value_b")).alias("diff"))
    )


def system_pairs(scores: DataFrame) -> DataFrame:
    """All unordered system pairs per (metric, k), common topics or not."""
    systems = scores.select("metric", "k", "system_name").distinct()
    a = systems.withColumnRenamed("system_name", "system_a")
    b = systems.withColumnRenamed("system_name", "system_b")
    return a.join(b, ["metric", "k"]).filter(F.col("system_a") < F.col("system_b"))


def _rounded_diff(paired: DataFrame, tie_decimals: int | None) -> DataFrame:
    d = F.col("diff") if tie_decimals is None else F.round("diff", tie_decimals)
    return paired.select(*PAIR_KEY, d.alias("d"))


def _described(pairs: DataFrame, d: DataFrame) -> DataFrame:
    """``pairs`` with their number of common topics and what both tests need of the differences ``d``."""
    stats = d.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("topics"),
        F.avg("d").alias("mean"),
        F.stddev_samp("d").alias("sd"),
        F.max(F.abs("d")).alias("max_abs"),
        F.count_if(F.col("d") == 0).alias("zeros"),
    )
    return pairs.join(stats, PAIR_KEY, "left").withColumns(
        {"topics": F.coalesce("topics", F.lit(0)).cast("bigint"), "zeros": F.coalesce("zeros", F.lit(0))})


def _with_t_test(pairs: DataFrame) -> DataFrame:
    """:func:`_described` pairs with ``t_stat`` and ``t_p``."""
    n = F.col("topics")
    t = (
        F.when((n < 2) | (F.col("max_abs") == 0), F.lit(None).cast("double"))
        .when(F.col("sd") == 0, F.signum("mean") * F.lit(float("inf")))
        .otherwise(F.col("mean") / (F.col("sd") / F.sqrt(n.cast("double"))))
    )
    return pairs.withColumn("t_stat", t).withColumn(
        "t_p", F.when(F.col("t_stat").isNotNull(), student_t_two_sided(F.col("t_stat"), (n - 1).cast("double"))))


def paired_t_test(scores: DataFrame, tie_decimals: int | None = TIE_DECIMALS) -> DataFrame:
    """Two-sided paired t-test for every system pair and metric."""
    d = _rounded_diff(paired_scores(scores), tie_decimals)
    return _with_t_test(_described(system_pairs(scores), d)).select(*PAIR_KEY, F.col("topics").alias("n"), "t_stat", "t_p")


def _flip_count(items, w2):
    """Sign-flip count with doubled signed-rank sum <= w2 (subset-sum DP)."""
    ranks = F.flatten(F.transform(items, lambda it: F.array_repeat(it["r2"].cast("long"), it["c"].cast("int"))))
    top = F.aggregate(ranks, F.lit(0).cast("long"), lambda acc, r: acc + r)
    start = F.transform(F.sequence(F.lit(0).cast("long"), top), lambda i: F.when(i == 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    dist = F.aggregate(
        ranks, start,
        lambda acc, r: F.transform(acc, lambda v, i: v + F.when(i >= r, F.get(acc, i - r)).otherwise(F.lit(0)).cast("long")),
    )
    return F.aggregate(F.slice(dist, 1, w2 + 1), F.lit(0).cast("long"), lambda acc, v: acc + v)


def _with_wilcoxon(pairs: DataFrame, d: DataFrame) -> DataFrame:
    """:func:`_described` pairs with ``ranked``, the differences that are not 0, ``w_stat`` and ``w_p``."""
    # Collapse tied |d| first; the rank window then runs over distinct values.
    values = d.filter(F.col("d") != 0).groupBy(*PAIR_KEY, F.abs("d").alias("a")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("d") > 0).alias("pos")
    )
    before = Window.partitionBy(*PAIR_KEY).orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    values = values.select(
        *PAIR_KEY, "c", "pos",
        (2 * F.coalesce(F.sum("c").over(before), F.lit(0)) + F.col("c") + 1).alias("r2"),  # doubled mid-rank
    )
    per_pair = values.groupBy(*PAIR_KEY).agg(
        F.sum("c").alias("n"),
        F.sum(F.col("pos") * F.col("r2")).alias("w2_plus"),
        F.max("c").alias("max_tie"),
        F.sum(F.col("c") * F.col("c") * F.col("c") - F.col("c")).alias("tie_term"),
    )
    # Ranks are gathered only for pairs with at most WILCOXON_FLIP_MAX_N
    # common topics, so each collected list holds at most that many items.
    few = pairs.filter(F.col("topics") <= WILCOXON_FLIP_MAX_N).select(*PAIR_KEY)
    items = values.join(few, PAIR_KEY, "left_semi").groupBy(*PAIR_KEY).agg(
        F.collect_list(F.struct("r2", "c")).alias("items")
    )
    out = pairs.join(per_pair, PAIR_KEY, "left").join(items, PAIR_KEY, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    w2 = F.least(F.col("w2_plus"), n * (n + 1) - F.col("w2_plus"))
    out = out.withColumns({"n": n, "w2": F.when(n > 0, w2)})
    clean = (F.col("zeros") == 0) & (F.col("max_tie") == 1)
    exact = clean & (F.col("n") <= WILCOXON_EXACT_MAX_N)
    flips = ~clean & (F.col("topics") <= WILCOXON_FLIP_MAX_N)
    out = out.withColumn("exact_w", F.when(exact & F.col("w2").isNotNull(), (F.col("w2") / 2).cast("bigint")))
    table = F.broadcast(wilcoxon_null_table(d.sparkSession).withColumnRenamed("n", "en").withColumnRenamed("w", "exact_w"))
    out = out.join(table, (out.n == table.en) & (out.exact_w == table.exact_w), "left").drop(table.exact_w)
    nd = F.col("n").cast("double")
    var = nd * (nd + 1) * (2 * nd + 1) / 24 - F.col("tie_term") / 48
    z = (F.col("w2") / 2 - nd * (nd + 1) / 4) / F.sqrt(var)
    flip_p = F.lit(2.0) * _flip_count(F.col("items"), F.col("w2").cast("int")) / F.pow(F.lit(2.0), nd)
    p = (
        F.when(F.col("w2").isNull(), F.lit(None).cast("double"))
        .when(exact, F.lit(2.0) * F.col("cdf"))
        .when(flips, flip_p)
        .otherwise(normal_two_sided(z))
    )
    return out.select(*pairs.columns, F.col("n").alias("ranked"), (F.col("w2") / 2).cast("double").alias("w_stat"),
                      cap_at_one(p).alias("w_p"))


def wilcoxon_test(scores: DataFrame, tie_decimals: int | None = TIE_DECIMALS) -> DataFrame:
    """Two-sided Wilcoxon signed-rank test for every system pair and metric."""
    d = _rounded_diff(paired_scores(scores), tie_decimals)
    return _with_wilcoxon(_described(system_pairs(scores), d), d).select(*PAIR_KEY, F.col("ranked").alias("n"), "w_stat", "w_p")


def pairwise_tests(scores: DataFrame, tie_decimals: int | None = TIE_DECIMALS) -> DataFrame:
    """Unrounded t and Wilcoxon results side by side per pair and metric."""
    d = _rounded_diff(paired_scores(scores), tie_decimals)
    return _with_wilcoxon(_with_t_test(_described(system_pairs(scores), d)), d).select(
        *PAIR_KEY, "t_stat", "t_p", "w_stat", "w_p")


def test_system_pairs(scores: DataFrame, pairs: Sequence[tuple[str, str]], label: str = "MAP@1000",
                      alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Both tests of one metric for the given (system_a, system_b) pairs alone, in their order.

    A pair named twice counts once; a name that is no system fails.  Differences are a's value minus
    b's, so turning a pair round negates ``mean_diff`` and ``t_stat`` only.
    """
    spark = scores.sparkSession
    values = checkpointed(_for_label(scores, label))
    pairs = list(dict.fromkeys((a, b) for a, b in pairs))
    metric, k = parse_label(label)
    named = spark.createDataFrame([(metric, k, a, b, i) for i, (a, b) in enumerate(pairs)],
                                  "metric string, k int, system_a string, system_b string, place int")
    wanted = spark.createDataFrame([(x,) for x in sorted({x for pair in pairs for x in pair})], "system_name string")
    unknown = [r[0] for r in wanted.join(values, "system_name", "left_anti").collect()]
    if unknown:
        raise ValueError(f"no such system: {sorted(unknown)}")
    sides = [values.select(F.col("system_name").alias(f"system_{s}"), "query_id", F.col("value").alias(f"value_{s}")) for s in "ab"]
    paired = named.join(sides[0], "system_a").join(sides[1], ["system_b", "query_id"])
    d = _rounded_diff(paired.withColumn("diff", F.col("value_a") - F.col("value_b")), TIE_DECIMALS)
    tested = _with_wilcoxon(_with_t_test(_described(named, d)), d)

    def flag(p: str):
        return F.coalesce(F.col(p) < alpha, F.lit(False))

    return tested.orderBy("place").select(
        "system_a", "system_b", F.col("topics").alias("n"), F.round("mean", TIE_DECIMALS).alias("mean_diff"),
        "t_stat", "t_p", flag("t_p").alias("t_significant"), "w_stat", "w_p", flag("w_p").alias("w_significant"))


def pairwise_significance(tests: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Tests rounded to 6 places with flags from the unrounded p < alpha."""
    return tests.select(
        *PAIR_KEY,
        F.round("t_stat", 6).alias("t_stat"), F.round("t_p", 6).alias("t_p"),
        F.coalesce(F.col("t_p") < alpha, F.lit(False)).alias("t_significant"),
        F.round("w_stat", 6).alias("w_stat"), F.round("w_p", 6).alias("w_p"),
        F.coalesce(F.col("w_p") < alpha, F.lit(False)).alias("w_significant"),
    )


def _for_label(df: DataFrame, label: str) -> DataFrame:
    metric, k = parse_label(label)
    return df.filter((F.col("metric") == metric) & (F.col("k") == k))


def significant_pairs(significance: DataFrame, test: str = "t", label: str = "MAP@1000") -> DataFrame:
    """Pairs flagged by the chosen test ('t' or 'wilcoxon') for one label."""
    if test not in ("t", "wilcoxon"):
        raise ValueError(f"unknown test {test!r}; use 't' or 'wilcoxon'")
    prefix = "t" if test == "t" else "w"
    return _for_label(significance, label).filter(F.col(f"{prefix}_significant")).select(
        "system_a", "system_b", F.col(f"{prefix}_p").alias("p")
    )


def significance_summary(significance: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Per label: total pairs and the count and percentage each test flags."""
    labels = list(labels) if labels is not None else all_labels()
    spark = significance.sparkSession
    wanted = spark.createDataFrame([(lab,) for lab in labels], "label string")
    counts = significance.groupBy(label_column().alias("label")).agg(
        F.count(F.lit(1)).alias("total_pairs"),
        F.count_if("t_significant").alias("t_pairs"),
        F.count_if("w_significant").alias("w_pairs"),
    )
    out = F.broadcast(wanted).join(counts, "label", "left")
    total = F.coalesce("total_pairs", F.lit(0)).cast("bigint")

    def pct(c):
        return F.when(total > 0, F.round(F.lit(100.0) * F.coalesce(c, F.lit(0)) / total, 1)).otherwise(F.lit(0.0))

    return out.select(
        "label", total.alias("total_pairs"),
        F.coalesce("t_pairs", F.lit(0)).cast("bigint").alias("t_pairs"), pct(F.col("t_pairs")).alias("t_pct"),
        F.coalesce("w_pairs", F.lit(0)).cast("bigint").alias("w_pairs"), pct(F.col("w_pairs")).alias("w_pct"),
    )


def p_value_matrix(significance: DataFrame, scores: DataFrame, label: str = "MAP@1000") -> DataFrame:
    """Symmetric system x system p-values of one label; diagonal 1.

    A missing Wilcoxon p becomes 1; a missing t p stays missing.
    """
    pairs = _for_label(significance, label).select("system_a", "system_b", "t_p", F.coalesce("w_p", F.lit(1.0)).alias("w_p"))
    systems = _for_label(scores, label).select("system_name").distinct()
    diagonal = systems.select(F.col("system_name").alias("row_system"), F.col("system_name").alias("col_system"),
                              F.lit(1.0).alias("t_p"), F.lit(1.0).alias("w_p"))
    forward = pairs.select(F.col("system_a").alias("row_system"), F.col("system_b").alias("col_system"), "t_p", "w_p")
    mirrored = pairs.select(F.col("system_b").alias("row_system"), F.col("system_a").alias("col_system"), "t_p", "w_p")
    return forward.unionByName(mirrored).unionByName(diagonal)


def bonferroni_significance(tests: DataFrame, label: str = "MAP@1000", alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Tests of one label with Bonferroni correction over all its m pairs."""
    rows = _for_label(tests, label)
    out = rows.withColumn("m", F.lit(rows.count()))

    def adj(p):
        return F.round(cap_at_one(p * F.col("m")), 6)

    return out.select(
        "system_a", "system_b",
        F.round("t_stat", 6).alias("t_stat"), adj(F.col("t_p")).alias("t_p_adj"),
        F.coalesce(F.col("t_p") <= F.lit(alpha) / F.col("m"), F.lit(False)).alias("t_significant"),
        F.round("w_stat", 6).alias("w_stat"), adj(F.col("w_p")).alias("w_p_adj"),
        F.coalesce(F.col("w_p") <= F.lit(alpha) / F.col("m"), F.lit(False)).alias("w_significant"),
    )


def bonferroni_summary(corrected: DataFrame, label: str = "MAP@1000", alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """One row: pairs m, alpha/m, and flagged counts and percentages per test."""
    agg = corrected.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_pairs"),
        F.count_if("t_significant").cast("bigint").alias("t_pairs"),
        F.count_if("w_significant").cast("bigint").alias("w_pairs"),
    )
    m = F.col("total_pairs")

    def pct(c):
        return F.when(m > 0, F.round(F.lit(100.0) * F.col(c) / m, 1)).otherwise(F.lit(0.0))

    return agg.select(
        F.lit(label).alias("label"), "total_pairs",
        F.when(m > 0, F.lit(alpha) / m).alias("adjusted_alpha"),
        "t_pairs", pct("t_pairs").alias("t_pct"), "w_pairs", pct("w_pairs").alias("w_pct"),
    )
