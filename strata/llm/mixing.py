"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Whole passes over a source come first; what is
left of its budget goes to documents drawn without replacement, where a document's
chance grows with its quality: each gets the key u ** (1 / quality) with u even in
(0, 1), and documents are taken by falling key until the budget is used up. Sources
are cut into ranges of keys first, so the running sums of a large source are spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stages import store
from strata.operators.relational import null_safe_join

WORD = r"[^\x20\x09-\x0D]+"

# Documents of one source that are summed up in order by one task, on average.
RANGE_ROWS = 50_000


def source_targets(sources: DataFrame, share: float, most: int, weights: Sequence[int]) -> DataFrame:
    """Add each source's ``target`` to rows (source, source_size).

    Sources by name, null last, weigh ``weights`` in turn and divide ``share`` times all
    words between them; what goes beyond ``most`` times a source is divided among the others.
    """
    last = F.col("source").isNull()
    parts = store(sources.repartitionByRange(last, "source").withColumn("part", F.spark_partition_id()), "sources")
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.groupBy("part").count().select("part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(last, "source")) - 1
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = store(parts.join(F.broadcast(starts), "part").select("source", "source_size", turn.alias("weight")),
                    "source_weights")

    ceiling = F.col("source_size") * most
    words, weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (words or 0)
    level, before = budget / (weight or 1), -1.0
    while level != before:  # words per unit of weight; grows while sources reach their ceiling
        full = ceiling < F.col("weight") * level
        used, open_weight = weighed.agg(F.sum(F.when(full, ceiling)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (budget - (used or 0)) / open_weight if open_weight else level
    return weighed.select("source", "source_size",
                          F.least(ceiling.cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, share: float = 1.5, most: int = 2,
                weights: Sequence[int] = (5, 2, 1), unlabelled: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` has doc_id, text and source; ``quality`` gives some doc_ids a ``weight`` of at
    least 1, the others count ``unlabelled``. Returns doc_id, size, source_size, target and taken. A
    document is taken whole, up to ``most`` times; the last one drawn is taken if that
    brings its source nearer to its target. Null texts have no words, a null source is a
    source, repeated rows are documents of their own, and reruns draw the same documents.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        best = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        sized = sized.join(best, "doc_id", "left")
        weight = F.greatest(F.coalesce("weight", F.lit(unlabelled)), F.lit(1.0))
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = store(sized.select("doc_id", "source", "size", F.pow(even, 1 / weight).alias("key")), "mix_sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, share, most, weights)
    ranges = sized.count() // RANGE_ROWS + 1
    sized = sized.withColumn("range", F.floor((1 - F.col("key")) * ranges))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    starts = null_safe_join(starts, targets, ["source"])

    order = Window.partitionBy("source", "range").orderBy(F.desc("key"), "doc_id", "size")
    end = F.col("start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("passes") * F.col("source_size")
    drawn = 2 * F.col("end") - F.col("size") < 2 * left  # more than half of it fits
    return (null_safe_join(sized, starts, ["source", "range"]).withColumn("end", end).withColumn("passes", passes)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("passes") + drawn.cast("int"))).alias("taken")))
