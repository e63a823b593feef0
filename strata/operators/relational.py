"""Relational building blocks: filters, lookups, grouped summaries, newest row
per key, set operations, top-k and positional slices.

Design rules kept throughout:

* one row per key is chosen with ``max`` of an ``(ordering, row)`` struct inside
  ``groupBy`` rather than a ``row_number`` window, because aggregation is partial (map-side): a key that
  holds a third of the table is reduced inside every input task before the
  shuffle instead of being sorted whole in one task;
* facts are aggregated *before* they meet a dimension, so the join sees one
  row per key instead of every fact row;
* a side is broadcast only after its size has been checked (``broadcast_if_small``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.scalar import col_of


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; key columns appear once."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def project(df: DataFrame, keep: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None,
            derive: Mapping[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select, rename, derive and drop columns in one projection."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if derive:
        out = out.withColumns(dict(derive))
    if drop:
        out = out.drop(*drop)
    return out


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in ``subset`` (or in any column)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def threshold_filter(df: DataFrame, col: str, above: float) -> DataFrame:
    """Rows with ``col > above`` (NULL never qualifies)."""
    return df.where(F.col(col) > F.lit(above))


def outside_bounds(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Rows where any bounded column lies outside its inclusive range; a NULL
    value does not by itself qualify a row."""
    cond = None
    for c, (lo, hi) in bounds.items():
        term = F.coalesce(~F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))
        cond = term if cond is None else cond | term
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   null_order_newest: bool = False) -> DataFrame:
    """Keep one row per key: the one that is greatest by ``order``.

    NULL keys form one group. Ties on ``order`` are broken by the whole row, so
    the choice is deterministic. With ``null_order_newest`` a NULL ordering
    value counts as newer than every other value.
    """
    cols = df.columns
    order_cols = [col_of(o) for o in order]
    parts = []
    for o in order_cols:
        if null_order_newest:
            parts.append(o.isNull())
        parts.append(o)
    # One struct of (ordering..., row): its maximum is the newest row, ties broken by
    # the row itself, and the aggregation buffer holds a single copy of the row.
    ranked = F.struct(*[p.alias(f"__o{i}") for i, p in enumerate(parts)],
                      F.struct(*[F.col(c) for c in cols]).alias("__row"))
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("__m"))
    return picked.select(*[F.col("__m.__row")[c].alias(c) for c in cols])


def any_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, chosen deterministically (the smallest whole row)."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in others])).alias("__row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col("__row")[c].alias(c) for c in others]) \
        .select(*df.columns)


def quarantine_split(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """``(valid_rows, rejected_rows)``; a NULL verdict counts as invalid."""
    ok = F.coalesce(valid, F.lit(False))
    return df.where(ok), df.where(~ok)


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` replace target rows with the same non-NULL key; the
    rest of ``source`` is inserted. NULL keys never match, so NULL-key rows of
    both sides are kept. ``source`` keys must be unique."""
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.unionByName(source)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns a frame lacks become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right`` (NULLs compare equal)."""
    return left.subtract(right)


def group_summary(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Named aggregates per group; NULL keys form their own group."""
    return df.groupBy(*by).agg(*[expr.alias(name) for name, expr in measures.items()])


def first_last_change(df: DataFrame, by: Sequence[str], order: str,
                      measures: Mapping[str, str]) -> DataFrame:
    """Per group, the value at the greatest ``order`` minus the value at the
    smallest, ignoring rows where the measure is NULL; NULL when never present."""
    aggs = []
    for out_name, measure in measures.items():
        present = F.col(measure).isNotNull()
        ordering = F.when(present, F.col(order))
        last = F.max_by(F.col(measure), ordering)
        first = F.min_by(F.col(measure), ordering)
        aggs.append((last - first).alias(out_name))
    return df.groupBy(*by).agg(*aggs)


def period_growth(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  prev_name: str = "prev", growth_name: str = "growth") -> DataFrame:
    """``(value - prev) / prev`` against the previous *row* of the key by
    period (even across a gap); NULL for the first row or when prev is 0."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(F.col(value), 1).over(w)
    return (df.withColumn(prev_name, prev)
            .withColumn(growth_name, F.try_divide(F.col(value) - F.col(prev_name), F.col(prev_name))))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a bounded ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL key has no row in ``dim``."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def drop_last_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """Every row except the ``n`` that come last by ``order``.

    Only the boundary is found with a bounded top-n; rows strictly before the
    boundary value pass through a plain filter. Rows *at* the boundary value
    are collapsed to ``(row, copies)`` groups and re-expanded with the number
    of copies that survive, so even a boundary value with many copies is never
    gathered into one task.
    """
    last = df.select(order).orderBy(F.col(order).desc_nulls_first()).limit(n)
    stats = last.agg(F.min(order).alias("cut"), F.count(F.lit(1)).alias("taken")).first()
    cut, taken = stats["cut"], stats["taken"]
    if taken == 0:
        return df
    if taken < n:
        return df.limit(0)
    before = df.where(F.col(order) < F.lit(cut))
    at_cut_removed = last.where(F.col(order) == F.lit(cut)).count()
    boundary = (df.where(F.col(order) == F.lit(cut))
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")))
    w = Window.orderBy(*[F.col(c).desc_nulls_first() for c in df.columns]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    boundary = boundary.withColumn("__before", F.coalesce(F.sum("__copies").over(w), F.lit(0)))
    remove = F.greatest(F.least(F.lit(at_cut_removed) - F.col("__before"), F.col("__copies")), F.lit(0))
    keep = (F.col("__copies") - remove).cast("int")
    kept = (boundary.where(keep > 0)
            .withColumn("__i", F.explode(F.sequence(F.lit(1), keep)))
            .select(*df.columns))
    return before.unionByName(kept)


def as_of(wanted: DataFrame, listings: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """The ``value`` of each ``key`` as it was known on each ``day``.

    ``wanted`` holds distinct (key, day) pairs; ``listings`` rows (key, day, value). The
    latest listing up to the day counts, before the first one the first, and for a NULL
    day the latest of all; of several values on one day the smallest non-NULL one. A key
    that is not listed, or NULL, gets NULL. There is no range join: both sides are put
    in one order by day, and each group holds at most one row per day of either.
    """
    known = (listings.where(F.col(key).isNotNull()).groupBy(key, day)
             .agg(F.struct(F.min(value).alias("value")).alias("known")).withColumn("asked", F.lit(False)))
    asked = wanted.select(key, day, F.lit(None).cast(known.schema["known"].dataType).alias("known"),
                          F.lit(True).alias("asked"))
    order = Window.partitionBy(key).orderBy(F.col(day).asc_nulls_last(), "asked")
    before = F.last("known", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("known", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (known.unionByName(asked).withColumn("known", F.coalesce(before, after)).where("asked")
            .select(key, day, F.col("known.value").alias(value)))
