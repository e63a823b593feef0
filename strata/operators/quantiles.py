"""Exact, linearly interpolated quantiles computed without gathering a group's
values into one task.

Spark's ``percentile``/``median`` aggregates hold every distinct value of a
group in one task's memory. ``exact_quantile`` instead:

1. collapses the column to a histogram of distinct ``(group, value)`` counts;
2. assigns each value to a bucket (bounds from an approximate percentile, as many
   as the histogram's size asks for; equal values share a bucket);
3. from per-``(group, bucket)`` totals (small) finds, for each group, the one or
   two buckets that hold the ranks ``floor((n-1)q)`` and ``ceil((n-1)q)``;
4. runs a cumulative count only over the histogram rows of those buckets.

The result equals pandas' default (linear) quantile and Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.ranking import BUCKET_ROWS, bucket_bounds, range_of
from strata.operators.relational import null_safe_join


def exact_quantiles(df: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str] = (),
                    count_out: str | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per ``by`` group that has a non-NULL ``value``, with the named
    quantiles of its non-NULL values (and their count when ``count_out`` is given),
    all from one histogram."""
    by = list(by)
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    hist = range_of(hist, value, bucket_bounds(hist, value, bucket_rows), "__b")

    totals = hist.groupBy(*by, "__b").agg(F.sum("__n").alias("__bn"))
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by)
    wanted = F.array(*[F.struct(F.lit(name).alias("__name"), F.lit(float(q)).alias("__q")) for name, q in quantiles.items()])
    totals = (totals
              .withColumn("__start", F.coalesce(F.sum("__bn").over(before), F.lit(0)))
              .withColumn("__total", F.sum("__bn").over(group))
              .select("*", F.inline(wanted))
              .withColumn("__pos", (F.col("__total") - 1).cast("double") * F.col("__q"))
              .withColumn("__lo", F.floor("__pos"))
              .withColumn("__hi", F.ceil("__pos")))

    def holds(p: str):
        return (F.col("__start") <= F.col(p)) & (F.col(p) < F.col("__start") + F.col("__bn"))

    targets = totals.where(holds("__lo") | holds("__hi")) \
        .select(*by, "__b", "__name", "__start", "__total", "__pos", "__lo", "__hi")

    cand = null_safe_join(hist, targets, by + ["__b"])
    running = Window.partitionBy(*by, "__name", "__b").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("__end", F.col("__start") + F.sum("__n").over(running)) \
        .withColumn("__first", F.col("__end") - F.col("__n"))

    def value_at(p: str, name: str):
        here = (F.col("__name") == name) & (F.col("__first") <= F.col(p)) & (F.col(p) < F.col("__end"))
        return F.max(F.when(here, v)).cast("double")

    def interpolated(name: str):
        part = F.max(F.when(F.col("__name") == name, F.col("__pos") - F.col("__lo")))
        low = value_at("__lo", name)
        return (low + part * (value_at("__hi", name) - low)).alias(name)

    res = cand.groupBy(*by).agg(F.first("__total").cast("bigint").alias("__total"), *map(interpolated, quantiles))
    return res.select(*by, *quantiles, *([F.col("__total").alias(count_out)] if count_out else []))


def exact_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                   out: str = "quantile", count_out: str | None = None,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``exact_quantiles`` for a single quantile."""
    return exact_quantiles(df, value, {out: q}, by, count_out, bucket_rows)


def approx_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                    out: str = "quantile", accuracy: int = 10_000) -> DataFrame:
    """Per group, a value of the column whose rank is within ``1/accuracy`` of
    the ``q`` rank (Greenwald-Khanna sketch, merged map-side)."""
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(F.col(value), float(q), accuracy).alias(out))
