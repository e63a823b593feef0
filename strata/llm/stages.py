"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir

# Rows of the membership filter's bit table, each holding 63 bits.
FILTER_WORDS = 1 << 17


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, which cuts its
    lineage and lets later steps survive lost executors without recomputing it."""
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def new_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def flag_members(frame: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column that is true for every row whose ``key`` occurs in
    ``keys``, and for few others.

    The filter is a table of at most ``FILTER_WORDS`` rows whatever the input, so
    it can be broadcast. With very many keys it passes more rows; an exact join
    of the flagged rows follows, so results do not depend on it.
    """
    word, held = (new_name(frame, name) for name in ("_word", "_bits"))
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 63))
    bits = (keys.select(spot.alias("_spot"))
            .groupBy((F.col("_spot") / 63).cast("long").alias(word))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(_spot % 63 as int))")).alias(held)))
    found = F.call_function("shiftright", F.col(held), (spot % 63).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1
    return (frame.withColumn(word, (spot / 63).cast("long")).join(F.broadcast(bits), word, "left")
            .withColumn(flag, F.coalesce(found, F.lit(False))).drop(word, held))


def drop_members(frame: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose ``key`` is in ``keys``; only rows that pass a small
    filter are shuffled."""
    maybe = new_name(frame, "_maybe")
    flagged = flag_members(frame, keys, key, maybe)
    kept = flagged.where(~F.col(maybe)).drop(maybe)
    return kept.unionByName(flagged.where(F.col(maybe)).drop(maybe).join(keys.select(key), key, "left_anti")
                            .select(kept.columns))


def join_popular(frame: DataFrame, table: DataFrame, keys: list[str], popular: Column) -> DataFrame:
    """Left join of ``frame`` with ``table``, which has one row per key.

    ``popular`` marks the rows of ``table`` that a large share of ``frame`` asks for. As
    their shares add up to one they are few, and go to all tasks instead of gathering
    their part of ``frame`` in one.
    """
    added = [name for name in table.columns if name not in keys]
    marked = table.where(popular).withColumn("_known", F.lit(True))
    seen = frame.join(F.broadcast(marked), keys, "left")
    rest = seen.where("_known is null").drop(*added, "_known").join(table.where(~popular), keys, "left")
    return seen.where("_known").drop("_known").unionByName(rest)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge table (a, b), as rows (node, component)
    where ``component`` is the smallest node of the component.

    Every node follows its smallest neighbour up to one that has none smaller. The
    edges between what is then left are treated in the same way until none remains,
    so each round works on less.
    """
    tidy = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = store(edges.select(*tidy(F.col("a"), F.col("b"))).where("a != b").distinct(), "component_edges")
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    first = True
    while not edges.isEmpty():
        ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        above = store(edges.select(F.inline(ways)).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                      .select("node", F.least("node", "near").alias("component")), "component_labels")
        while True:
            roots = above.select(F.col("node").alias("component"), F.col("component").alias("root"))
            moved = store(above.join(roots, "component").select("node", F.col("root").alias("component"),
                                                                (F.col("root") != F.col("component")).alias("moved")),
                          "component_labels")
            above = moved.drop("moved")
            if moved.where("moved").isEmpty():
                break
        if first:
            labels, first = above, False
        else:
            roots = above.select(F.col("node").alias("component"), F.col("component").alias("root"))
            labels = store(labels.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component")),
                           "component_labels")
        ends = [above.select(F.col("node").alias(end), F.col("component").alias(f"{end}_root")) for end in "ab"]
        edges = store(edges.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
                      .select(*tidy(F.col("a_root"), F.col("b_root"))).distinct(), "component_edges")
    return labels
