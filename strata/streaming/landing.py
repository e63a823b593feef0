"""Structured Streaming jobs over landing folders.

Both jobs read files as they arrive (each file once, tracked in the
checkpoint), can be stopped at any point and resume from the checkpoint, and
use ``trigger(availableNow=True)`` so a scheduled run processes everything that
has landed and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.warehouse import FACT_COLUMNS, fact_orders_frame


def _source(spark: SparkSession, landing_dir: str, schema: StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ingest_to_bronze(spark: SparkSession, landing_dir: str, schema: StructType,
                     table_path: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Append every landed file to the bronze table at ``table_path`` exactly once.

    The Parquet file sink records committed files in the table's metadata log,
    and the checkpoint records which source files each batch read, so a batch
    that is retried after a failure neither duplicates nor loses rows.
    """
    query = (_source(spark, landing_dir, schema, max_files_per_trigger)
             .writeStream.format("parquet").option("path", table_path)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a table written by ``ingest_to_bronze``."""
    return spark.read.parquet(table_path)


def daily_facts_to_table(spark: SparkSession, landing_dir: str, schema: StructType,
                         fact_path: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Build each landed day's order fact (from that day's rows alone) and write
    it under its ``batch_date``.

    Every micro-batch keeps its rows by day beside the checkpoint. The days that it
    brings are then rebuilt from all rows kept for them, so a day may arrive in any
    number of files, while the other days are not read. Replaying a batch after a
    failure replaces what it had kept and writes the same facts again.
    """
    kept = f"{checkpoint_dir}/landed"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{kept}/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("batch_date").parquet(own)
        days = [row[0] for row in spark.read.schema(schema).parquet(own).select("batch_date").distinct().collect()]
        landed = (spark.read.schema(schema).parquet(kept).where(F.col("batch_date").isin(days))
                  .select(*schema.fieldNames()))
        facts = fact_orders_frame(landed, by=("batch_date",))
        (facts.hint("rebalance", "batch_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_date")
         .parquet(fact_path))

    query = (_source(spark, landing_dir, schema, max_files_per_trigger)
             .writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_facts(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(
        F.col("batch_date").cast("date"), *FACT_COLUMNS)
