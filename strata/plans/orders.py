"""Order-table upkeep: partitioned write, partition pruning, in-place style
updates and deletes as table versions, schema evolution, time travel, history,
compaction, range clustering and statistics.

Input: ``web_orders``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from strata.functions.scalar import band, keyed_uniform
from strata.operators import table_ops
from strata.session import new_run_dir
from strata.sources.files import csv_scan, read_table
from strata.sources.sinks import overwrite_table

# Declared schema of the orders file.
ORDERS_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("order_timestamp", TimestampNTZType()),
    StructField("customer_id", StringType()), StructField("country", StringType()),
    StructField("amount", DoubleType()), StructField("status", StringType()),
])
PARTITION_COLUMNS = ["country", "order_date"]
TABLE_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields] + ["order_date"]
EVOLVED_COLUMNS = TABLE_COLUMNS + ["payment_method", "coupon_code"]

# Coupon tiers: the first amount threshold reached gives the code.
COUPON_TIERS = [(3000.0, "SAVE300"), (1500.0, "SAVE150"), (500.0, "FLAT50")]

# Payment method shares of paid orders, by amount tier: (upper bound, [(method, share)]).
PAID_METHOD_SHARES = [
    (1000.0, [("COD", 0.60), ("UPI", 0.40)]),
    (4000.0, [("COD", 0.30), ("UPI", 0.35), ("CARD", 0.35)]),
    (None, [("UPI", 0.40), ("CARD", 0.60)]),
]

PAYMENT_SEED = 42


def with_order_date(df: DataFrame) -> DataFrame:
    """Every row, with ``order_date`` = the calendar date of ``order_timestamp``."""
    return df.withColumn("order_date", F.to_date("order_timestamp")).select(*TABLE_COLUMNS)


def _t0(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_order_date(read_table(spark, data_dir, "web_orders"))


def _pick(u, shares):
    out, edge = None, 0.0
    for method, share in shares:
        edge += share
        test = u < F.lit(edge)
        out = F.when(test, F.lit(method)) if out is None else out.when(test, F.lit(method))
    return out.otherwise(F.lit(shares[-1][0]))


def payment_method(seed: int = PAYMENT_SEED):
    """Payment method by status; paid orders draw a method by amount tier with a
    repeatable uniform keyed on ``order_id`` and the seed."""
    u = keyed_uniform([F.col("order_id")], seed, "payment_method")
    amount = F.col("amount")
    paid = None
    for bound, shares in PAID_METHOD_SHARES:
        choice = _pick(u, shares)
        if bound is None:
            paid = paid.otherwise(choice)
        else:
            test = amount < F.lit(bound)
            paid = F.when(test, choice) if paid is None else paid.when(test, choice)
    status = F.col("status")
    return (F.when(status == "CREATED", F.lit("NOT COMPLETED"))
            .when(status == "CANCELLED", F.when(u < 0.5, F.lit("REFUNDED")))
            .when(status == "PAID", paid))


def evolving_batch(df: DataFrame, seed: int = PAYMENT_SEED) -> DataFrame:
    """Rows with the two new columns ``payment_method`` and ``coupon_code``."""
    return df.withColumns({
        "payment_method": payment_method(seed),
        "coupon_code": band("amount", COUPON_TIERS, None),
    }).select(*df.columns, "payment_method", "coupon_code")


# --------------------------------------------------------------------------- table steps

def create_orders_table(t0: DataFrame, root: str) -> int:
    return table_ops.create_table(t0.select(*TABLE_COLUMNS), root, PARTITION_COLUMNS)


def created_to_paid():
    """Condition and new values of the status update."""
    return F.col("status") == "CREATED", {"status": F.lit("PAID")}


def band_to_cancelled(lo: float = 50.0, hi: float = 200.0):
    """Condition and new values of the cancellation band."""
    return F.col("amount").between(lo, hi), {"status": F.lit("CANCELLED")}


def small_order(below: float = 210.0):
    return F.col("amount") < below


def mark_created_paid(spark: SparkSession, root: str) -> int:
    return table_ops.commit_update(spark, root, *created_to_paid(), PARTITION_COLUMNS)


def cancel_band(spark: SparkSession, root: str, lo: float = 50.0, hi: float = 200.0) -> int:
    return table_ops.commit_update(spark, root, *band_to_cancelled(lo, hi), PARTITION_COLUMNS)


def delete_small(spark: SparkSession, root: str, below: float = 210.0) -> int:
    return table_ops.commit_delete(spark, root, small_order(below), PARTITION_COLUMNS)


def append_evolving(spark: SparkSession, root: str) -> int:
    """Append every row of the current version again with the two new columns."""
    current = table_ops.read_version(spark, root)
    return table_ops.commit_append(spark, root, evolving_batch(current), PARTITION_COLUMNS)


def run_lifecycle(spark: SparkSession, t0: DataFrame, root: str) -> None:
    """v0 write, v1 CREATED to PAID, v2 evolving append, v3 cancellation band,
    v4 delete of small orders."""
    create_orders_table(t0, root)
    mark_created_paid(spark, root)
    append_evolving(spark, root)
    cancel_band(spark, root)
    delete_small(spark, root)


# --------------------------------------------------------------------------- queries

def create_from_csv(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Read the orders file under the declared schema, derive the order date,
    write the table partitioned by country then date, and read it back."""
    orders = csv_scan(spark, csv_path, ORDERS_SCHEMA)
    create_orders_table(with_order_date(orders), root)
    return table_ops.read_version(spark, root).select(*TABLE_COLUMNS)


def _base_table(spark: SparkSession, data_dir: str) -> str:
    root = new_run_dir(spark, "orders")
    create_orders_table(_t0(spark, data_dir), root)
    return root


def partition_counts(spark: SparkSession, data_dir: str, country: str = "UK") -> DataFrame:
    """Rows per order date of one country; the country filter prunes partitions."""
    table = table_ops.read_version(spark, _base_table(spark, data_dir))
    return (table.where(F.col("country") == country).groupBy("country", "order_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))


def partition_filter(spark: SparkSession, data_dir: str, country: str | None = "US",
                     order_date: str | None = "2024-01-20") -> DataFrame:
    """Orders of one country and/or date, read by partition columns only."""
    table = table_ops.read_version(spark, _base_table(spark, data_dir))
    if country is not None:
        table = table.where(F.col("country") == country)
    if order_date is not None:
        table = table.where(F.col("order_date") == F.lit(order_date).cast("date"))
    return table.select(*TABLE_COLUMNS)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partition values present; only partition columns are read."""
    table = table_ops.read_version(spark, _base_table(spark, data_dir))
    return table.select(*PARTITION_COLUMNS).distinct()


def status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _base_table(spark, data_dir)
    mark_created_paid(spark, root)
    return table_ops.read_version(spark, root).select(*TABLE_COLUMNS)


def cancel_band_update(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _base_table(spark, data_dir)
    cancel_band(spark, root)
    return table_ops.read_version(spark, root).select(*TABLE_COLUMNS)


def delete_small_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _base_table(spark, data_dir)
    delete_small(spark, root)
    return table_ops.read_version(spark, root).select(*TABLE_COLUMNS)


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _base_table(spark, data_dir)
    append_evolving(spark, root)
    return table_ops.read_version(spark, root).select(*EVOLVED_COLUMNS)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "orders")
    run_lifecycle(spark, _t0(spark, data_dir), root)
    return table_ops.read_version(spark, root).select(*EVOLVED_COLUMNS)


def time_travel(spark: SparkSession, data_dir: str, version: int | None = 1) -> DataFrame:
    root = new_run_dir(spark, "orders")
    run_lifecycle(spark, _t0(spark, data_dir), root)
    table = table_ops.read_version(spark, root, version)
    return table.select(*[c for c in EVOLVED_COLUMNS if c in table.columns])


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "orders")
    run_lifecycle(spark, _t0(spark, data_dir), root)
    return table_ops.history(spark, root).select(
        "version", "operation", "rows_affected", "row_count", "committed_at")


def change_feed(spark: SparkSession, data_dir: str, first: int = 0, last: int = 4) -> DataFrame:
    """Row-level changes of the orders table from version ``first`` to ``last``.

    Adding inserted and updated-after rows and taking away the others gives every
    version again, so a copy of the table can follow without reading it anew."""
    root = new_run_dir(spark, "orders")
    run_lifecycle(spark, _t0(spark, data_dir), root)
    before = lambda version: table_ops.read_version(spark, root, version - 1)
    steps = [
        lambda: table_ops.inserted_rows(table_ops.read_added(spark, root, 0)),
        lambda: table_ops.updated_rows(before(1), *created_to_paid()),
        lambda: table_ops.inserted_rows(table_ops.read_added(spark, root, 2)),
        lambda: table_ops.updated_rows(before(3), *band_to_cancelled()),
        lambda: table_ops.deleted_rows(before(4), small_order()),
    ]
    feed = None
    for version in range(max(first, 0), min(last, len(steps) - 1) + 1):
        changes = steps[version]().withColumn("version", F.lit(version).cast("bigint"))
        feed = changes if feed is None else feed.unionByName(changes, allowMissingColumns=True)
    if feed is None:
        raise ValueError(f"no versions from {first} to {last}")
    missing = {c: F.lit(None).cast("string") for c in EVOLVED_COLUMNS if c not in feed.columns}
    return feed.withColumns(missing).select("version", "change_type", *EVOLVED_COLUMNS)


def cluster_by_customer_and_time(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Rewrite clustered on customer and order time together, so that a filter on
    either one skips files; read back."""
    dst = f"{new_run_dir(spark, 'orders')}/clustered"
    table_ops.cluster_by_columns(read_table(spark, data_dir, "web_orders"), ["customer_id", "order_timestamp"], files, dst)
    return spark.read.parquet(dst).select(*[f.name for f in ORDERS_SCHEMA.fields])


def cluster_by_customer(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Rewrite clustered on customer id into at most ``files`` files; read back."""
    dst = f"{new_run_dir(spark, 'orders')}/clustered"
    table_ops.cluster_by(spark, read_table(spark, data_dir, "web_orders"), "customer_id", files, dst)
    return spark.read.parquet(dst).select(*[f.name for f in ORDERS_SCHEMA.fields])


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column statistics, stored next to a written copy of the table."""
    root = new_run_dir(spark, "orders")
    orders = read_table(spark, data_dir, "web_orders")
    overwrite_table(orders, f"{root}/table")
    stats = table_ops.column_stats(spark.read.parquet(f"{root}/table"))
    overwrite_table(stats, f"{root}/table_stats")
    return spark.read.parquet(f"{root}/table_stats")


def compact_table(spark: SparkSession, src: str, target_files: int | None = None) -> DataFrame:
    """Compact the table at ``src`` into a new folder, by default into files of an even
    size; return its rows."""
    dst = f"{new_run_dir(spark, 'orders')}/compacted"
    table_ops.compact_files(spark, src, dst, target_files)
    return spark.read.parquet(dst)
