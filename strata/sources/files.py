"""Scans: Parquet tables, headered CSV, JSON documents, folders of CSV files and
dated landing files."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def csv_scan(spark: SparkSession, path: str | Sequence[str],
             schema: StructType | str | None = None) -> DataFrame:
    """Headered CSV. With a schema there is no inference pass; without one types
    are inferred. A missing path raises."""
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path if isinstance(path, str) else list(path))


def json_scan(spark: SparkSession, path: str | Sequence[str],
              schema: StructType | str | None = None,
              multi_line: bool = True) -> DataFrame:
    """JSON files; by default each file is one document (an array of records)."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Paths of the top-level files of ``folder`` matching ``glob``.

    Uses the binary-file source with only the path column selected, so file
    contents are never read.
    """
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", glob)
               .option("recursiveFileLookup", False)
               .load(folder)
               .select("path"))
    return sorted(row.path for row in listing.collect())


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Column names of each headered CSV file, from the files' first lines, read in one job."""
    lines = (spark.read.text(list(paths)).where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line"))
             .groupBy("path").agg(F.min_by("value", "line").alias("header")).collect())
    return {row.path: tuple(next(csv.reader([row.header]))) for row in lines}


def csv_header_groups(spark: SparkSession, folder: str,
                      glob: str = "*.csv") -> dict[tuple[str, ...], list[str]]:
    """Top-level CSV files of ``folder`` grouped by their header. Raises
    ``FileNotFoundError`` when there is none."""
    paths = list_files(spark, folder, glob)
    if not paths:
        raise FileNotFoundError(f"no {glob} files in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(csv_headers(spark, paths).items()):
        groups.setdefault(header, []).append(path)
    return groups


def csv_directory_scan(spark: SparkSession, folder: str, schema: StructType,
                       file_column: str = "source_file", glob: str = "*.csv",
                       groups: dict[tuple[str, ...], list[str]] | None = None) -> DataFrame:
    """Every top-level CSV file of ``folder``, columns matched by *name*.

    Files are grouped by header; each group is one distributed read with an
    all-text schema in that header's order, so files with reordered or missing
    columns still line up. Columns of ``schema`` a file lacks are NULL, values
    are cast by name to ``schema``, and each row is tagged with its file name.
    Raises ``FileNotFoundError`` when the folder holds no matching file.
    """
    groups = groups if groups is not None else csv_header_groups(spark, folder, glob)
    wanted = {field.name: field.dataType for field in schema.fields}
    parts = []
    for header, members in groups.items():
        text_schema = ", ".join(f"`{name}` string" for name in header)
        part = (spark.read.option("header", True)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .schema(text_schema).csv(members))
        present = [name for name in header if name in wanted]
        part = part.select(
            *[F.col(f"`{name}`").cast(wanted[name]).alias(name) for name in present],
            F.col("_metadata.file_name").alias(file_column),
        )
        parts.append(part)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    columns = [name for name in wanted if name != file_column]
    out = [F.col(name) if name in combined.columns else F.lit(None).cast(wanted[name]).alias(name)
           for name in columns]
    return combined.select(*out, F.col(file_column))


def file_date(file_name: Column, pattern: str = r"(\d{8})") -> Column:
    """The ``yyyyMMdd`` date embedded in a file name."""
    return F.to_date(F.regexp_extract(file_name, pattern, 1), "yyyyMMdd")


def dated_landing_scan(spark: SparkSession, base: str, kind: str, start: str, end: str,
                       schema: StructType | str) -> DataFrame:
    """Read ``{base}/{kind}/{kind}_YYYYMMDD.*`` files dated from ``start`` to ``end``.

    Orders arrive as JSON documents and the other kinds as CSV. The whole range
    is one scan; ``batch_date`` comes from each row's file name, and the date
    filter applies to that derived column.
    """
    folder = f"{base.rstrip('/')}/{kind}"
    if kind == "orders":
        frame = json_scan(spark, folder, schema)
    else:
        frame = csv_scan(spark, folder, schema)
    batch_date = file_date(F.col("_metadata.file_name"))
    return (frame.withColumn("batch_date", batch_date)
            .where(F.col("batch_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def inline_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small table from Python rows or a pandas frame."""
    return spark.createDataFrame(rows, schema)
