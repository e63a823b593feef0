"""Table changes and upkeep on plain Parquet folders.

A *versioned table* is a folder holding data folders plus an append-only
``_history`` table. Each history row is one committed version: its number,
operation, affected and total row counts, commit time, schema, and the list
of data folders that make it up. Updates and deletes write the changed table
to a new folder (copy-on-write); an append writes only the new batch and lists
it after the previous version's folders. A version becomes visible only when
its history row is written, after its data is complete, so a failed step
leaves the previous version current and a retry is safe. Older versions stay
readable (time travel).

The row-level operators (``update_where``, ``delete_where``) are plain
projections and filters, so they run as one scan-and-write stage.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.scalar import plain_number, timestamp_text
from strata.operators.ranking import bucket_of

# Size of a data file unless the caller gives a number of files.
FILE_BYTES = 256 << 20

HISTORY_SCHEMA = ("version bigint, operation string, rows_affected bigint, row_count bigint, "
                  "committed_at timestamp, schema_json string, paths array<string>")


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``cond`` get ``assignments``; right-hand sides see the old
    row; a NULL condition leaves the row unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c)
                       if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows matching ``cond``; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write one folder per value combination of ``by``. The rebalance hint
    groups rows by ``by`` and lets adaptive execution split a skewed value
    (a country holding most orders) over several evenly sized files."""
    writer_input = df.hint("rebalance", *by) if by else df
    writer = writer_input.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/_history")


def _latest(spark: SparkSession, root: str, version: int | None = None):
    hist = history(spark, root)
    if version is None:
        return hist.orderBy(F.col("version").desc()).first()
    return hist.where(F.col("version") == version).first()


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table as of ``version`` (latest when None), under that version's schema.
    Columns a data folder lacks read as NULL."""
    entry = _latest(spark, root, version)
    if entry is None:
        raise ValueError(f"no version {version} in {root}")
    schema = StructType.fromJson(json.loads(entry["schema_json"]))
    table = spark.read.option("basePath", root).schema(schema).parquet(*entry["paths"])
    return table.select(*schema.fieldNames())


def _commit(spark: SparkSession, root: str, version: int, operation: str, affected: int,
            rows: int, schema: StructType, paths: list[str]) -> None:
    entry = spark.createDataFrame(
        [(version, operation, affected, rows, None, schema.json(), paths)], HISTORY_SCHEMA) \
        .withColumn("committed_at", F.current_timestamp())
    entry.write.mode("append").parquet(f"{root}/_history")


def _new_batch(root: str) -> str:
    """A new data folder, named so that all folders of a version can be read as one table."""
    return f"{root}/batch=b{uuid.uuid4().hex}"


def _write_observed(df: DataFrame, path: str, by: Sequence[str]) -> int:
    """Write ``df`` and count its rows in the same job."""
    obs = Observation()
    write_partitioned(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, by)
    return int(obs.get.get("rows", 0))


def create_table(df: DataFrame, root: str, by: Sequence[str]) -> int:
    """Write ``df`` as version 0 (operation WRITE); returns the version."""
    spark = df.sparkSession
    path = _new_batch(root)
    rows = _write_observed(df, path, by)
    _commit(spark, root, 0, "WRITE", rows, rows, df.schema, [path])
    return 0


def commit_update(spark: SparkSession, root: str, cond: Column,
                  assignments: Mapping[str, Column], by: Sequence[str]) -> int:
    """New version with ``update_where`` applied; rows_affected counts the rows
    the condition matched, observed during the rewrite itself."""
    prev = _latest(spark, root)
    current = read_version(spark, root)
    obs = Observation()
    observed = current.observe(obs, F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.coalesce(cond, F.lit(False))).alias("matched"))
    path = _new_batch(root)
    write_partitioned(update_where(observed, cond, assignments), path, by)
    got = obs.get
    version = prev["version"] + 1
    _commit(spark, root, version, "UPDATE", int(got["matched"]), int(got["rows"]),
            current.schema, [path])
    return version


def commit_delete(spark: SparkSession, root: str, cond: Column, by: Sequence[str]) -> int:
    """New version without the rows matching ``cond``; rows_affected = removed rows."""
    prev = _latest(spark, root)
    current = read_version(spark, root)
    path = _new_batch(root)
    rows = _write_observed(delete_where(current, cond), path, by)
    version = prev["version"] + 1
    _commit(spark, root, version, "DELETE", prev["row_count"] - rows, rows, current.schema, [path])
    return version


def commit_append(spark: SparkSession, root: str, batch: DataFrame, by: Sequence[str]) -> int:
    """New version = previous folders plus ``batch``, whose new columns extend
    the schema (older rows read NULL there)."""
    prev = _latest(spark, root)
    old_schema = StructType.fromJson(json.loads(prev["schema_json"]))
    merged = StructType(list(old_schema.fields) + [f for f in batch.schema.fields
                                                   if f.name not in old_schema.fieldNames()])
    path = _new_batch(root)
    rows = _write_observed(batch, path, by)
    version = prev["version"] + 1
    _commit(spark, root, version, "APPEND", rows, prev["row_count"] + rows, merged,
            list(prev["paths"]) + [path])
    return version


def read_added(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The rows that ``version`` wrote to new data folders: all rows of a first
    write, the batch of an append."""
    entry, before = _latest(spark, root, version), _latest(spark, root, version - 1)
    new = [path for path in entry["paths"] if before is None or path not in before["paths"]]
    schema = StructType.fromJson(json.loads(entry["schema_json"]))
    return spark.read.option("basePath", root).schema(schema).parquet(*new).select(*schema.fieldNames())


def inserted_rows(df: DataFrame) -> DataFrame:
    """Change rows of an insert: the new rows under ``change_type`` 'insert'."""
    return df.select(F.lit("insert").alias("change_type"), "*")


def updated_rows(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Change rows of ``update_where``: each matching row before and after, in one scan."""
    after = F.struct(*[(assignments[c] if c in assignments else F.col(c)).alias(c) for c in df.columns])
    change = lambda kind, row: F.struct(F.lit(kind).alias("change_type"), row.alias("row"))
    both = F.array(change("update_before", F.struct(*df.columns)), change("update_after", after))
    return df.where(cond).select(F.inline(both)).select("change_type", "row.*")


def deleted_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Change rows of ``delete_where``: the removed rows under ``change_type`` 'delete'."""
    return df.where(cond).select(F.lit("delete").alias("change_type"), "*")


def files_for(df: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many files of about ``file_bytes`` the Parquet files behind ``df`` would fill."""
    sizes = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) \
        .groupBy("f").agg(F.first("s").alias("s"))
    return max(1, math.ceil((sizes.agg(F.sum("s")).first()[0] or 0) / file_bytes))


def compact_files(spark: SparkSession, src: str, dst: str, target_files: int | None = None) -> str:
    """Rewrite the Parquet table at ``src`` into at most ``target_files`` files (by
    default, as many as its bytes fill) at ``dst`` without a shuffle (``coalesce``
    merges input splits). The source is untouched; readers switch to ``dst`` once this returns."""
    table = spark.read.parquet(src)
    table.coalesce(target_files or files_for(table)).write.mode("errorifexists").parquet(dst)
    return dst


def cluster_by(spark: SparkSession, df: DataFrame, column: str, files: int | None, dst: str) -> str:
    """Rewrite ``df`` into at most ``files`` files (None: as many as its bytes fill)
    with disjoint, sorted ranges of ``column`` (range partitioning keeps every value in one partition), so
    min/max statistics let readers filtering on ``column`` skip files."""
    (df.repartitionByRange(files or files_for(df), F.col(column)).sortWithinPartitions(column)
     .write.mode("errorifexists").parquet(dst))
    return dst


def range_bounds(df: DataFrame, column: str, buckets: int) -> list:
    """Where to cut ``column`` into about ``buckets`` ranges with equally many rows;
    works for any type that can be sorted. At most ``buckets`` values."""
    lows = (df.select(column).where(F.col(column).isNotNull()).repartitionByRange(buckets, column)
            .groupBy(F.spark_partition_id().alias("part")).agg(F.min(column).alias("low")).collect())
    return sorted(row["low"] for row in lows)[1:]


def interleave_bits(numbers: Sequence[Column], bits: int) -> Column:
    """One number from the bits of several in turn, highest first (a Z-order curve)."""
    total = F.lit(0)
    for bit in range(bits):
        for place, number in enumerate(numbers):
            own = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            total = total + F.shiftleft(own, bit * len(numbers) + len(numbers) - 1 - place)
    return total


def cluster_by_columns(df: DataFrame, columns: Sequence[str], files: int | None, dst: str, bits: int = 4) -> str:
    """Rewrite ``df`` into at most ``files`` files (None: as many as its bytes fill)
    clustered on several columns at once, so that a filter on any of them can skip files by their smallest and largest values.

    Each column is cut into ``2 ** bits`` ranges of equally many rows; files follow the
    interleaved range numbers. NULLs lie in the first range."""
    numbers = [F.greatest(bucket_of(F.col(c), range_bounds(df, c, 1 << bits)), F.lit(0)) for c in columns]
    (df.withColumn("__z", interleave_bits(numbers, bits)).repartitionByRange(files or files_for(df), "__z")
     .sortWithinPartitions("__z", *columns).drop("__z").write.mode("errorifexists").parquet(dst))
    return dst


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Data files holding rows of the table at ``path``: count, bytes, rows."""
    files = (spark.read.parquet(path)
             .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
             .groupBy("f").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n")))
    return files.agg(F.count(F.lit(1)).cast("bigint").alias("file_count"),
                     F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_bytes"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"))


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: minimum and maximum non-NULL value as text (numbers in plain
    decimal, timestamps as ``YYYY-MM-DD HH:MM:SS[.ffffff]``, text by code point),
    NULL count and exact distinct count - all from one aggregation."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max"),
                 F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                 F.count_distinct(c).alias(f"{f.name}__distinct")]
    one = df.agg(*aggs)

    def as_text(col: Column, dtype: str) -> Column:
        if dtype.startswith("timestamp"):
            return timestamp_text(col)
        if dtype in ("double", "float", "int", "bigint", "smallint", "tinyint") \
                or dtype.startswith("decimal"):
            return plain_number(col)
        return col.cast("string")

    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        as_text(F.col(f"{f.name}__min"), f.dataType.simpleString()).alias("min_value"),
                        as_text(F.col(f"{f.name}__max"), f.dataType.simpleString()).alias("max_value"),
                        F.col(f"{f.name}__nulls").cast("bigint").alias("null_count"),
                        F.col(f"{f.name}__distinct").cast("bigint").alias("distinct_count"))
               for f in df.schema.fields]
    return one.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
