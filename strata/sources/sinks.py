"""Sinks: overwrite, append, partitioned write, typed staging loads, JDBC loads
and the nested JSON report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import new_run_dir


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the Parquet table at ``path``; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append a batch to the Parquet table at ``path``, creating it if absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def writes_table(name: str, *order: str):
    """Decorator for jobs: write the result as table ``name`` in a fresh run
    folder and return it as read back. ``order`` names the columns by which the
    result is listed; a leading ``-`` means largest first."""
    def wrap(job):
        @wraps(job)
        def run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
            frame = job(spark, data_dir, **options)
            path = overwrite_table(frame, f"{new_run_dir(spark, 'tables')}/{name}")
            written = spark.read.schema(frame.schema).parquet(path)
            keys = [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc(c) for c in order]
            return written.orderBy(*keys) if keys else written
        return run
    return wrap


def save_as_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` and register it in the catalog as ``name``."""
    df.write.mode(mode).option("path", path).saveAsTable(name)
    return name


def declare_database(spark: SparkSession, name: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def declare_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet table with the declared columns and types, unless it exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staging_load(df: DataFrame, schema: StructType, path: str) -> str:
    """Truncate-and-load: replace the staging table with ``df`` under ``schema``."""
    return overwrite_table(conform(df, schema), path)


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Truncate-and-load into a relational database table, keeping its DDL."""
    (df.write.mode("overwrite").option("truncate", True)
     .jdbc(url=url, table=table, properties=properties))


def jdbc_read(spark: SparkSession, url: str, table: str,
              properties: dict[str, str]) -> DataFrame:
    """Read a relational database table back for checks."""
    return spark.read.jdbc(url=url, table=table, properties=properties)


def stamp_ingestion(df: DataFrame, source_system: str, at: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp`` (the load clock) and ``source_system``."""
    return df.withColumns({
        "ingestion_timestamp": at if at is not None else F.current_timestamp(),
        "source_system": F.lit(source_system),
    })


def keyed_map(key: str, value: str) -> Column:
    """Aggregate expression: a map from ``key`` to ``value`` over the grouped rows.

    Meant for report sections keyed by a dimension (stores, products, days),
    whose size is bounded by that dimension.
    """
    return F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))


def json_report(report: DataFrame, path: str) -> str:
    """Write a one-row report as a single JSON document (dates must be text)."""
    report.coalesce(1).write.mode("overwrite").json(path)
    return path
