"""Ranks over a whole table without a single-partition window.

``rank().over(Window.orderBy(...))`` with no partition key moves every row to
one task. ``rank_desc`` computes the same numbers in a partitioned way:

1. rows collapse to a histogram of distinct ``(group, score)`` values with their
   row counts (partial aggregation, so a value held by a third of the rows is
   one histogram row);
2. bucket bounds over the score are taken once from an approximate percentile, as
   many as the histogram's size asks for; equal scores always share a bucket;
3. per ``(group, bucket)`` totals (at most groups x buckets rows) give the
   number of rows in all higher buckets;
4. inside each bucket a window partitioned by ``(group, bucket)`` adds the
   rows with a higher score in the same bucket;
5. the ranks are joined back on ``(group, score)``; rows without a score all take
   the rank after the scored rows of their group, so they never share a join key.

rank = 1 + rows of the same group with a strictly higher score, so ties share a
rank and the next rank skips, and NULL scores rank after every scored row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.relational import null_safe_join

# Distinct values that one window sorts, and the most bounds that are looked for.
BUCKET_ROWS = 200_000
MOST_BUCKETS = 8192


def bucket_bounds(values: DataFrame, col: str, bucket_rows: int = BUCKET_ROWS) -> list:
    """Sorted distinct values that cut ``col`` into ranges of about ``bucket_rows`` rows
    each, so that a range does not grow with the data. Found in one pass: the quantiles
    are taken finely, and only as many of them are kept as the number of rows asks for."""
    # One text literal: thousands of single ones would take seconds to plan.
    probs = F.split(F.lit(",".join(str(i / MOST_BUCKETS) for i in range(1, MOST_BUCKETS))), ",").cast("array<double>")
    row = values.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col(col), probs, 4 * MOST_BUCKETS).alias("b")).first()
    buckets = min(-(-row["n"] // bucket_rows), MOST_BUCKETS)
    return sorted({row["b"][i * MOST_BUCKETS // buckets - 1] for i in range(1, buckets)})


def range_of(df: DataFrame, col: str, bounds: Sequence, out: str) -> DataFrame:
    """Add ``out``, the number of ``bounds`` that are at most ``col``, by binary search.
    ``col`` must not be NULL."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    edges = sorted({float(b) for b in bounds})
    split = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="__edge", outputCol=out, handleInvalid="keep")
    return split.transform(df.withColumn("__edge", F.col(col).cast("double"))).drop("__edge") \
        .withColumn(out, F.col(out).cast("int"))


def bucket_of(c: Column, bounds: Sequence) -> Column:
    """Index of the bucket holding ``c``: the number of bounds ``<= c``, found by
    a balanced tree of comparisons (log depth, code-generated). NULL gives -1."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(c >= F.lit(bounds[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))
    return F.when(c.isNull(), F.lit(-1)).otherwise(search(0, len(bounds)))


def rank_desc(df: DataFrame, score: str, by: Sequence[str] = (), out: str = "rank",
              bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``out`` = 1 + rows of the same ``by`` group with a strictly higher
    ``score`` (NULL ``by`` values form their own group; NULL scores rank last)."""
    by = list(by)
    scored = F.col(score).isNotNull()
    counts = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("__n"))
    hist = range_of(counts.where(scored), score, bucket_bounds(counts, score, bucket_rows), "__b")

    totals = hist.groupBy(*by, "__b").agg(F.sum("__n").alias("__bn"))
    above = Window.partitionBy(*by).orderBy(F.col("__b").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__above", F.coalesce(F.sum("__bn").over(above), F.lit(0))) \
        .drop("__bn")

    within = Window.partitionBy(*by, "__b").orderBy(F.col(score).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = null_safe_join(hist, totals, by + ["__b"])
    ranked = ranked.withColumn(
        out, (F.lit(1) + F.col("__above")
              + F.coalesce(F.sum("__n").over(within), F.lit(0))).cast("int"))
    placed = null_safe_join(df.where(scored), ranked.select(*by, score, out), by + [score])

    after_scored = F.lit(1) + F.coalesce(F.sum(F.when(scored, F.col("__n"))), F.lit(0))
    last = counts.groupBy(*by).agg(after_scored.cast("int").alias(out))
    unscored = df.where(~scored)
    unscored = null_safe_join(unscored, last, by) if by else unscored.withColumn(out, last.scalar())
    return placed.unionByName(unscored)
