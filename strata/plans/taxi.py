"""Taxi ride screening: raw trips, suspicious rides, weekly statistics, the
dearest flagged rides, and the validation checks over those layers.

Input: ``taxi_trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import monday_of_week
from strata.operators.quality import null_profile
from strata.operators.relational import outside_bounds, threshold_filter, top_k
from strata.session import new_run_dir
from strata.sources.files import read_table
from strata.sources.sinks import declare_database, save_as_table, writes_table

TRIP_COLUMNS = ["id", "pickup_datetime", "fare_amount", "trip_distance", "passenger_count",
                "pickup_longitude", "pickup_latitude"]

# Service area: pickups outside these inclusive latitude/longitude ranges are reported.
SERVICE_AREA = {"pickup_latitude": (40.0, 42.0), "pickup_longitude": (-75.0, -72.0)}

# A fare above this multiple of the distance is suspicious.
FARE_PER_MILE_LIMIT = 6.0

# Names of the tables a full run writes, in dependency order.
LAYER_TABLES = ["taxi_raw_records", "flagged_rides", "weekly_stats", "top_3"]


def raw_records_frame(trips: DataFrame) -> DataFrame:
    """Trips with a positive distance; everything else as received."""
    return trips.where(F.col("trip_distance") > 0).select(*TRIP_COLUMNS)


def flagged_rides_frame(raw: DataFrame) -> DataFrame:
    """``High Fare`` when the fare exceeds 6x the distance, else ``Invalid
    Passenger Count`` for zero passengers; other rows are dropped."""
    high = F.col("fare_amount") > F.lit(FARE_PER_MILE_LIMIT) * F.col("trip_distance")
    empty = F.col("passenger_count") == 0
    reason = F.when(high, F.lit("High Fare")).when(empty, F.lit("Invalid Passenger Count"))
    return (raw.withColumn("week", monday_of_week("pickup_datetime"))
            .withColumn("flag_reason", reason)
            .where(F.col("flag_reason").isNotNull()))


def weekly_stats_frame(raw: DataFrame) -> DataFrame:
    """Per Monday-based week: mean fare and distance (2 places), passengers, rides."""
    return (raw.groupBy(monday_of_week("pickup_datetime").alias("week"))
            .agg(F.round(F.avg("fare_amount"), 2).alias("avg_fare"),
                 F.round(F.avg("trip_distance"), 2).alias("avg_distance"),
                 F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.count(F.lit(1)).cast("bigint").alias("total_rides")))


def top_flagged_frame(flagged: DataFrame, weekly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` dearest flagged rides with their week's statistics.

    The weekly table has one row per week, so a left join cannot add or drop
    rides; the top-k is therefore taken first and only ``k`` rows are joined.
    """
    best = top_k(flagged, k, [F.col("fare_amount").desc_nulls_last(), F.col("id"),
                              F.col("pickup_datetime")])
    return (best.join(weekly, "week", "left")
            .select("id", "week", "fare_amount", "trip_distance", "passenger_count",
                    "pickup_longitude", "pickup_latitude", "avg_fare", "avg_distance",
                    "passengers", "total_rides"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records_frame(read_table(spark, data_dir, "taxi_trips"))


@writes_table("taxi.raw_records")
def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir)


@writes_table("taxi.flagged_rides")
def flagged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_rides_frame(_raw(spark, data_dir))


@writes_table("taxi.weekly_stats")
def weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_stats_frame(_raw(spark, data_dir))


@writes_table("taxi.top_flagged_rides")
def top_flagged_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return top_flagged_frame(flagged_rides_frame(raw), weekly_stats_frame(raw))


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the key trip columns over raw trips (0, never NULL)."""
    return null_profile(_raw(spark, data_dir), {
        "null_id": "id", "null_pickup": "pickup_datetime", "null_fare": "fare_amount",
        "null_distance": "trip_distance", "null_passengers": "passenger_count"})


def out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips picked up outside the service area."""
    return outside_bounds(_raw(spark, data_dir), SERVICE_AREA)


def threshold_screens(spark: SparkSession, data_dir: str, max_distance: float = 9.0,
                      max_fare: float = 30.0) -> DataFrame:
    """Long-distance and high-fare screens over raw trips, largest first."""
    raw = _raw(spark, data_dir)
    long_trips = threshold_filter(raw, "trip_distance", max_distance) \
        .select(F.lit("long_distance").alias("screen"), *TRIP_COLUMNS, F.col("trip_distance").alias("__v"))
    dear = threshold_filter(raw, "fare_amount", max_fare) \
        .select(F.lit("high_fare").alias("screen"), *TRIP_COLUMNS, F.col("fare_amount").alias("__v"))
    return (long_trips.unionByName(dear)
            .orderBy("screen", F.col("__v").desc()).drop("__v"))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, flagged, weekly and top-table row counts from one pass over raw trips."""
    raw = _raw(spark, data_dir)
    flagged = (F.col("fare_amount") > F.lit(FARE_PER_MILE_LIMIT) * F.col("trip_distance")) \
        | (F.col("passenger_count") == 0)
    week = monday_of_week("pickup_datetime")
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw"),
        F.count_if(F.coalesce(flagged, F.lit(False))).cast("bigint").alias("flagged"),
        # Rides without a pickup time form a week of their own in the weekly statistics.
        (F.count_distinct(week) + F.max(F.when(week.isNull(), 1).otherwise(0))).alias("weeks"),
    ).withColumns({"weeks": F.coalesce("weeks", F.lit(0)).cast("bigint"),
                   "gold_output": F.least(F.col("flagged"), F.lit(3)).cast("bigint")})


def unmatched_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top flagged rides whose week's statistics are missing (empty = pass)."""
    top = top_flagged_rides(spark, data_dir)
    return top.where(F.col("avg_fare").isNull() | F.col("avg_distance").isNull())


def build_layers(spark: SparkSession, trips: DataFrame, database: str, root: str) -> DataFrame:
    """Write the four tables in dependency order, each read back by the next,
    register them in ``database`` and return their row counts."""
    declare_database(spark, database)
    save_as_table(raw_records_frame(trips), f"{database}.taxi_raw_records", f"{root}/taxi_raw_records")
    raw = spark.table(f"{database}.taxi_raw_records")
    save_as_table(flagged_rides_frame(raw), f"{database}.flagged_rides", f"{root}/flagged_rides")
    save_as_table(weekly_stats_frame(raw), f"{database}.weekly_stats", f"{root}/weekly_stats")
    save_as_table(top_flagged_frame(spark.table(f"{database}.flagged_rides"),
                                    spark.table(f"{database}.weekly_stats")),
                  f"{database}.top_3", f"{root}/top_3")
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in LAYER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layered_refresh(spark: SparkSession, data_dir: str, database: str = "taxi") -> DataFrame:
    root = new_run_dir(spark, "taxi")
    return build_layers(spark, read_table(spark, data_dir, "taxi_trips"), database, root)


def table_inventory_frame(spark: SparkSession, database: str,
                          expected: list[str] = LAYER_TABLES) -> DataFrame:
    """For each expected table: does it exist in ``database``, and its rows."""
    rows = []
    for name in expected:
        present = spark.catalog.tableExists(f"{database}.{name}")
        count = spark.table(f"{database}.{name}").count() if present else None
        rows.append((name, present, count))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")


def table_inventory(spark: SparkSession, data_dir: str, database: str = "taxi") -> DataFrame:
    """Run the layered refresh, then confirm the expected tables exist."""
    layered_refresh(spark, data_dir, database)
    return table_inventory_frame(spark, database)
