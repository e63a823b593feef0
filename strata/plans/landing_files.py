"""Loads a date range of daily landing files into typed staging tables and reports
every file that was expected, so that a missing or unfinished day is seen at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from strata.plans.warehouse import STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS
from strata.sources.files import csv_headers, file_date
from strata.sources.sinks import declare_table, stamp_ingestion, staging_load

# What lands each day: declared columns and file type.
LANDING_FILES = {"customers": (STG_CUSTOMERS, "csv"), "products": (STG_PRODUCTS, "csv"), "orders": (STG_ORDERS, "json")}

# Unquoted nothing is NULL and "" is empty text; no value is taken for NULL by its text.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\0", "emptyValue": "", "enforceSchema": False}


class MissingColumnError(ValueError):
    """A landing file lacks a declared column."""


def staging_schema(schema: StructType) -> StructType:
    """The declared columns, the file's date and the ingestion stamps."""
    return (StructType([*schema.fields]).add("batch_date", DateType()).add("ingestion_timestamp", TimestampType())
            .add("source_system", StringType()))


def expected_files(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per kind and day of the range with the name that its file should have."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(ending).alias("ending"))
                      for kind, (_, ending) in LANDING_FILES.items()])
    return (spark.range(1).select(F.explode(days).alias("batch_date"), F.lit(0).alias("_"))
            .select("batch_date", F.inline(kinds))
            .select("kind", "batch_date", F.concat("kind", F.lit("_"), F.date_format("batch_date", "yyyyMMdd"), F.lit("."),
                                                   "ending").alias("file_name")))


def present_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Names and paths of all files below the landing folder; their contents are not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing_dir)
    return listing.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path")


def require_columns(columns: dict[str, set[str]], schema: StructType) -> None:
    lacking = {path: sorted(set(schema.fieldNames()) - own) for path, own in columns.items()}
    lacking = {path: names for path, names in lacking.items() if names}
    if lacking:
        raise MissingColumnError("; ".join(f"{path} lacks {', '.join(names)}" for path, names in sorted(lacking.items())))


def read_landed(spark: SparkSession, paths: list[str], schema: StructType, ending: str) -> DataFrame:
    """Rows of the files as text, columns matched by name, with ``batch_date`` from the
    file name. Raises ``MissingColumnError`` before anything is loaded."""
    names = schema.fieldNames()
    if ending == "json":
        keys = (spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"),
                                              F.explode(F.json_object_keys("value")).alias("key"))
                .distinct().groupBy("path").agg(F.collect_set("key").alias("keys")).collect())
        require_columns({row.path: set(row["keys"]) for row in keys}, schema)
        parts = [spark.read.schema(", ".join(f"`{name}` string" for name in names)).json(paths)]
    else:
        groups: dict[tuple[str, ...], list[str]] = {}
        headers = csv_headers(spark, paths)
        require_columns({path: set(header) for path, header in headers.items()}, schema)
        for path, header in headers.items():
            groups.setdefault(header, []).append(path)
        parts = [spark.read.options(**CSV_OPTIONS).schema(", ".join(f"`{name}` string" for name in header)).csv(members)
                 for header, members in groups.items()]
    rows = [part.select(*names, file_date(F.col("_metadata.file_name")).alias("batch_date")) for part in parts]
    for part in rows[1:]:
        rows[0] = rows[0].unionByName(part)
    return rows[0]


def load_landing_files(spark: SparkSession, landing_dir: str, staging_dir: str, first: str, last: str,
                       source_system: str = "landing") -> DataFrame:
    """Replace the staging tables below ``staging_dir`` with the rows of the range's files.

    Returns one row per expected file: whether it was loaded, its rows and NULL cells,
    and whether its day is complete."""
    expected = expected_files(spark, first, last)
    found = expected.join(present_files(spark, landing_dir), "file_name")
    paths: dict[str, list[str]] = {kind: [] for kind in LANDING_FILES}
    for row in found.select("kind", "path").collect():  # at most one per kind and day
        paths[row["kind"]].append(row["path"])
    landed = {kind: read_landed(spark, sorted(own), *LANDING_FILES[kind]) for kind, own in paths.items() if own}

    counts = None
    for kind, (schema, _) in LANDING_FILES.items():
        table, declared = f"{staging_dir}/stg_{kind}", staging_schema(schema)
        declare_table(spark, table, declared)
        rows = landed.get(kind)
        staging_load(stamp_ingestion(rows, source_system) if rows is not None else spark.createDataFrame([], declared),
                     declared, table)
        nulls = sum((F.col(name).isNull().cast("long") for name in schema.fieldNames()), F.lit(0))
        own = (spark.read.schema(declared).parquet(table).groupBy("batch_date")
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum(nulls).alias("null_cells"))
               .select(F.lit(kind).alias("kind"), "*"))
        counts = own if counts is None else counts.unionByName(own)

    present = found.select("kind", "batch_date").distinct().withColumn("status", F.lit("LOADED"))
    complete = present.groupBy("batch_date").agg((F.count(F.lit(1)) == len(LANDING_FILES)).alias("day_complete"))
    none = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return (expected.join(present, ["kind", "batch_date"], "left").join(counts, ["kind", "batch_date"], "left")
            .join(complete, "batch_date", "left")
            .select("kind", "batch_date", "file_name", F.coalesce("status", F.lit("MISSING")).alias("status"),
                    none("row_count"), none("null_cells"), F.coalesce("day_complete", F.lit(False)).alias("day_complete")))
