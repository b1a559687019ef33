"""Tail probabilities and exact null distributions as Spark expressions.

Spark SQL has no beta or error function, so the tails call the Apache
Commons Math library that ships with Spark through ``reflect``.  ``reflect``
returns a string and is treated as non-deterministic, which Spark forbids
inside aggregates; callers therefore compute p-values in a projection after
aggregating.

The exact null distributions depend only on the sample size.  They are small
tables that Spark builds from integer recurrences and that queries join on
(n, statistic): Wilcoxon signed-rank for n <= 50 (about 22,000 rows) and
Kendall's inversions for n <= 33 (about 6,000 rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BETA_CLASS = "org.apache.commons.math3.special.Beta"
ERF_CLASS = "org.apache.commons.math3.special.Erf"

# Sample sizes up to which the exact distributions are used.
WILCOXON_EXACT_MAX_N = 50
WILCOXON_FLIP_MAX_N = 13
KENDALL_EXACT_MAX_N = 33


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def cap_at_one(p: Column) -> Column:
    """min(1, p), keeping NULL as NULL (``least`` alone would turn NULL into 1)."""
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(),
                  _reflect_double(BETA_CLASS, "regularizedBeta", x, a, b))


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    p = I_{df/(df+t^2)}(df/2, 1/2); an infinite t gives 0.  Capped at 1.
    """
    x = F.when(F.abs(t) == F.lit(float("inf")), F.lit(0.0)).otherwise(df / (df + t * t))
    return cap_at_one(regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))


def correlation_t_two_sided(r: Column, df: Column) -> Column:
    """Two-sided p of a correlation r tested with t = r*sqrt(df/(1-r^2)).

    Then df/(df+t^2) = (1-r)(1+r), so |r| = 1 gives p = 0 without forming t.
    """
    x = F.when(r.isNotNull(), F.greatest(F.lit(0.0), (F.lit(1.0) - r) * (F.lit(1.0) + r)))
    return cap_at_one(regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))


def normal_two_sided(z: Column) -> Column:
    """Two-sided standard normal tail, erfc(|z|/sqrt(2)), capped at 1."""
    arg = F.abs(z) / F.lit(2.0 ** 0.5)
    return cap_at_one(F.when(z.isNotNull(), _reflect_double(ERF_CLASS, "erfc", arg)))


def wilcoxon_null_table(spark: SparkSession, max_n: int = WILCOXON_EXACT_MAX_N) -> DataFrame:
    """Exact signed-rank distribution: columns n, w, cdf = P(W <= w).

    W is the sum of a uniformly random subset of 1..n.  Subset counts come
    from the recurrence c_i(s) = c_{i-1}(s) + c_{i-1}(s - i), evaluated per n
    with array functions; the cumulative sum is a window per n.
    """
    counts = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("n")),
        F.array(F.lit(1).cast("long")),
        lambda acc, i: F.transform(
            F.sequence(F.lit(0).cast("long"), F.size(acc).cast("long") - 1 + i),
            lambda s: F.coalesce(F.get(acc, s.cast("int")), F.lit(0).cast("long"))
            + F.coalesce(F.get(acc, (s - i).cast("int")), F.lit(0).cast("long")),
        ),
    )
    table = spark.range(1, max_n + 1).withColumnRenamed("id", "n").select("n", F.posexplode(counts).alias("w", "count"))
    upto = Window.partitionBy("n").orderBy("w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.select(
        "n", F.col("w").cast("bigint").alias("w"),
        (F.sum("count").over(upto).cast("double") / F.pow(F.lit(2.0), F.col("n"))).alias("cdf"),
    )


def kendall_null_table(spark: SparkSession, max_n: int = KENDALL_EXACT_MAX_N) -> DataFrame:
    """Exact distribution of inversions: columns n, c, cdf = P(inversions <= c).

    Permutations of n items by inversion count (Mahonian numbers) follow
    m_i(s) = sum of m_{i-1}(s - j) for j = 0..i-1.  Counts are kept as
    doubles, since n! overflows 64-bit integers beyond n = 20; the ratios
    used as probabilities keep full double precision.
    """
    counts = F.aggregate(
        F.sequence(F.lit(1), F.col("n").cast("int")),
        F.array(F.lit(1.0)),
        lambda acc, i: F.transform(
            F.sequence(F.lit(0), F.size(acc) + i - 2),
            lambda s: F.aggregate(
                F.sequence(F.lit(0), i - 1),
                F.lit(0.0),
                lambda a, j: a + F.coalesce(F.get(acc, s - j), F.lit(0.0)),
            ),
        ),
    )
    table = spark.range(1, max_n + 1).withColumnRenamed("id", "n").select("n", F.posexplode(counts).alias("c", "count"))
    upto = Window.partitionBy("n").orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("n")
    return table.select(
        "n", F.col("c").cast("bigint").alias("c"),
        (F.sum("count").over(upto) / F.sum("count").over(whole)).alias("cdf"),
    )


def few_inversions(n: Column, c: Column) -> Column:
    """P(inversions <= c) of a random order of ``n`` items, for ``c`` of 0 (one order) or 1 (n orders)."""
    one_order = F.aggregate(F.sequence(F.lit(1), n.cast("int")), F.lit(1.0), lambda share, i: share / i)
    return one_order * F.when(c == 0, F.lit(1)).otherwise(n)


def average_rank_lookup(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Average (mid) ranks of the distinct values of ``value`` within ``group``.

    Ties share the mean of the positions they occupy.  The ranking window
    runs over distinct values with their counts, so tied rows are collapsed
    before any sort.  Returns group columns, ``value``, ``ties`` (the count)
    and ``avg_rank``.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("ties"))
    before = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *group, value, "ties",
        (F.coalesce(F.sum("ties").over(before), F.lit(0)) + (F.col("ties") + F.lit(1)) / F.lit(2.0)).alias("avg_rank"),
    )
