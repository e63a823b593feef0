"""Retail sales layers: bronze landing, silver cleaning with quarantine,
incremental upsert behind a watermark, and four gold marts.

Inputs: ``txn_bronze`` (sales rows as landed, with load stamps),
``product_master`` and ``store_master``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from strata.functions.scalar import lookup, utc_date, utc_timestamp_from_text
from strata.operators.relational import any_row_per_key, latest_per_key, merge_upsert
from strata.session import materialize, new_run_dir
from strata.sources.files import read_table
from strata.sources.sinks import append_table, overwrite_table, writes_table

# Declared schema of a landed sales file.
SALES_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("transaction_timestamp", StringType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DecimalType(12, 2)),
    StructField("discount", DecimalType(12, 2)),
    StructField("currency", StringType()),
    StructField("ingestion_timestamp", TimestampNTZType()),
    StructField("source_system", StringType()),
    StructField("source_file", StringType()),
])

# USD value of one unit of each accepted currency; other codes have no rate.
EXCHANGE_RATES = {"USD": 1.0, "INR": 0.012, "EUR": 1.1}

# Cursor value before any batch has been processed.
INITIAL_MARK = "1900-01-01 00:00:00"

SILVER_COLUMNS = [
    "transaction_id", "transaction_timestamp", "store_id", "product_id", "quantity",
    "unit_price", "discount", "currency", "bronze_ingestion_timestamp", "source_system",
    "source_file", "silver_processing_timestamp", "transaction_ts_utc", "exchange_rate",
    "total_amount_corrected", "total_amount_usd",
]

SALES_TABLES = ("silver.sales", "silver.sales_quarantine")
GOLD_MARTS = ("gold.daily_sales", "gold.product_performance", "gold.store_revenue", "gold.monthly_revenue")

LOG_SCHEMA = ("run_id string, table_name string, status string, processing_time timestamp, "
              "row_count int, error_message string")


# --------------------------------------------------------------------------- silver

def latest_sale_per_transaction(bronze: DataFrame) -> DataFrame:
    """One bronze row per ``transaction_id`` (NULL ids form one group): the most
    recently ingested; ties broken deterministically by the whole row."""
    return latest_per_key(bronze, ["transaction_id"], ["ingestion_timestamp"])


def derive_silver_columns(rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Rename the ingestion stamp and add processing time, UTC sale time, the
    exchange rate, the recomputed amount and its USD value."""
    corrected = F.round(F.col("quantity") * F.col("unit_price") - F.col("discount"), 2) \
        .cast(DecimalType(24, 2))
    rate = lookup("currency", EXCHANGE_RATES, "double")
    return rows.select(
        "transaction_id", "transaction_timestamp", "store_id", "product_id", "quantity",
        "unit_price", "discount", "currency",
        F.col("ingestion_timestamp").alias("bronze_ingestion_timestamp"),
        "source_system", "source_file",
        (processed_at if processed_at is not None else F.current_timestamp())
        .alias("silver_processing_timestamp"),
        utc_timestamp_from_text("transaction_timestamp").alias("transaction_ts_utc"),
        rate.alias("exchange_rate"),
        corrected.alias("total_amount_corrected"),
        (corrected.cast("double") * rate).alias("total_amount_usd"),
    )


def valid_sale() -> Column:
    """Silver validity: positive quantity, known product, store and rate. A NULL
    verdict is treated as invalid by the callers."""
    return ((F.col("quantity") > 0) & F.col("product_id").isNotNull()
            & F.col("store_id").isNotNull() & F.col("exchange_rate").isNotNull())


def chosen_sales(bronze: DataFrame) -> DataFrame:
    """Deduplicated, derived sales with a non-NULL boolean ``__valid`` column."""
    derived = derive_silver_columns(latest_sale_per_transaction(bronze))
    return derived.withColumn("__valid", F.coalesce(valid_sale(), F.lit(False)))


def silver_sales_frame(bronze: DataFrame) -> DataFrame:
    return chosen_sales(bronze).where("__valid").drop("__valid")


def quarantine_frame(bronze: DataFrame) -> DataFrame:
    return chosen_sales(bronze).where(~F.col("__valid")).drop("__valid")


def silver_stores_frame(stores: DataFrame) -> DataFrame:
    """Stores with a non-NULL id, one row per id, stamped with processing time."""
    one = any_row_per_key(stores.where(F.col("store_id").isNotNull()), ["store_id"])
    return one.withColumn("silver_processing_timestamp", F.current_timestamp())


def silver_products_frame(products: DataFrame) -> DataFrame:
    """Products with a non-NULL id, one row per id, so joins are not inflated."""
    return any_row_per_key(products.where(F.col("product_id").isNotNull()), ["product_id"])


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_sales_frame(read_table(spark, data_dir, "txn_bronze"))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales: valid, deduplicated, derived rows of all bronze sales. The
    rejected rows go to the quarantine table and both row counts to the run log."""
    root = new_run_dir(spark, "retail")
    require_success(load_sales(spark, read_table(spark, data_dir, "txn_bronze"), root))
    return current_table(spark, root)


@writes_table("silver.sales_quarantine")
def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated bronze sales rows that fail the validity rule."""
    return quarantine_frame(read_table(spark, data_dir, "txn_bronze"))


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver store dimension; its row count goes to the run log."""
    frame = silver_stores_frame(read_table(spark, data_dir, "store_master"))
    return load_dimension(spark, "silver.stores", frame, new_run_dir(spark, "retail"))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver product dimension; its row count goes to the run log."""
    frame = silver_products_frame(read_table(spark, data_dir, "product_master"))
    return load_dimension(spark, "silver.products", frame, new_run_dir(spark, "retail"))


# --------------------------------------------------------------------------- gold

def revenue_usd() -> Column:
    """Sum of the USD amounts in cents. Amounts have at most five decimals, so they
    add up exactly as decimals and half cents never depend on the order of rows."""
    return F.round(F.sum(F.col("total_amount_usd").cast("decimal(32,6)")), 2).cast("double")


def daily_sales_frame(sales: DataFrame) -> DataFrame:
    """Per UTC sale day: transactions and USD revenue (rounded to cents).

    Silver holds one row per transaction id, so counting non-NULL ids equals a
    distinct count without the extra shuffle a distinct aggregate needs.
    """
    return (sales.groupBy(utc_date("transaction_ts_utc").alias("sales_date"))
            .agg(F.count("transaction_id").cast("bigint").alias("total_orders"),
                 revenue_usd().alias("total_revenue_usd")))


def daily_sales_approx_frame(sales: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily sales with a HyperLogLog++ distinct count (relative error ``rsd``)
    for histories where the input is not known to be unique per id."""
    return (sales.groupBy(utc_date("transaction_ts_utc").alias("sales_date"))
            .agg(F.approx_count_distinct("transaction_id", rsd).cast("bigint")
                 .alias("total_orders_approx"),
                 revenue_usd().alias("total_revenue_usd")))


def product_performance_frame(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and USD revenue per known product. Sales are aggregated per product
    first, so the join sees one row per product id."""
    per_product = (sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                        revenue_usd().alias("total_revenue_usd")))
    return (per_product.join(products.select("product_id", "product_name", "category", "brand"),
                             "product_id", "inner")
            .select("product_id", "product_name", "category", "brand", "total_quantity_sold",
                    "total_revenue_usd"))


def store_revenue_frame(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """USD revenue and transactions per known store, aggregated before the join."""
    per_store = (sales.where(F.col("store_id").isNotNull()).groupBy("store_id")
                 .agg(revenue_usd().alias("total_revenue_usd"),
                      F.count("transaction_id").cast("bigint").alias("total_transactions")))
    return (per_store.join(stores.select("store_id", "store_name", "region", "country"),
                           "store_id", "inner")
            .select("store_id", "store_name", "region", "country",
                    "total_revenue_usd", "total_transactions"))


def monthly_revenue_frame(sales: DataFrame) -> DataFrame:
    """USD revenue per calendar year and month of the UTC sale time."""
    day = utc_date("transaction_ts_utc")
    return (sales.groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(revenue_usd().alias("total_revenue_usd")))


@writes_table("gold.daily_sales")
def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_frame(_silver(spark, data_dir))


def daily_sales_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_approx_frame(_silver(spark, data_dir))


@writes_table("gold.product_performance")
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance_frame(
        _silver(spark, data_dir), silver_products_frame(read_table(spark, data_dir, "product_master")))


@writes_table("gold.store_revenue")
def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_revenue_frame(
        _silver(spark, data_dir), silver_stores_frame(read_table(spark, data_dir, "store_master")))


@writes_table("gold.monthly_revenue")
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_frame(_silver(spark, data_dir))


# --------------------------------------------------------------------------- checks

def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows, distinct ids, silver, quarantine and daily-mart rows in one
    row, from a single aggregation over bronze: the same newest-row choice as
    silver, carrying each id's copy count along."""
    bronze = read_table(spark, data_dir, "txn_bronze")
    whole = F.struct(*bronze.columns)
    picked = (bronze.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("__copies"),
                   F.max(F.struct(F.col("ingestion_timestamp").alias("__o"), whole.alias("__row")))
                   .alias("__m")))
    rows = (picked.select("__copies", "__m.__row.*")
            .withColumn("exchange_rate", lookup("currency", EXCHANGE_RATES, "double")))
    enriched = rows.select(
        "__copies",
        F.coalesce(valid_sale(), F.lit(False)).alias("__valid"),
        utc_date(utc_timestamp_from_text("transaction_timestamp")).alias("__day"))
    valid = F.col("__valid")
    return enriched.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.count_if(valid).cast("bigint").alias("silver_rows"),
        F.count_if(~valid).cast("bigint").alias("quarantine_rows"),
        (F.count_distinct(F.when(valid, F.col("__day")))
         + F.coalesce(F.max(F.when(valid & F.col("__day").isNull(), 1)), F.lit(0)))
        .cast("bigint").alias("daily_rows"),
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids carried by more than one bronze row: total rows and
    distinct row versions. Two partial aggregations, so a hot id is reduced
    map-side."""
    bronze = read_table(spark, data_dir, "txn_bronze")
    versions = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("__n").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("occurrences") > 1))


# --------------------------------------------------------------------------- stored layers

def _append_log(spark: SparkSession, path: str, run_id: str | None, at: datetime,
                entries: list[tuple[str, str, int, str | None]]) -> DataFrame:
    """Append one row per written table to the run log at ``path`` and return these rows."""
    run_id = run_id or uuid.uuid4().hex
    log = spark.createDataFrame([(run_id, name, status, at, count, err) for name, status, count, err in entries],
                                LOG_SCHEMA)
    append_table(log, path)
    return log


def require_success(log: DataFrame) -> None:
    """Raise the first error of a run log, if it has any."""
    failed = log.where("status = 'FAILED'").first()
    if failed is not None:
        raise RuntimeError(f"{failed.table_name}: {failed.error_message}")


def _write_logged(spark: SparkSession, frames: dict[str, object], root: str,
                  version: int | None = None) -> list:
    """Write each table (a frame or a callable giving one), under ``version`` if
    given; a failure is logged and the remaining tables are still attempted."""
    entries = []
    for name, make in frames.items():
        try:
            frame = make() if callable(make) else make
            path = f"{root}/{name}" if version is None else _version_path(root, name, version)
            overwrite_table(frame, path)
            entries.append((name, "SUCCESS", spark.read.parquet(path).count(), None))
        except Exception as exc:  # the run log records failures per table
            entries.append((name, "FAILED", 0, str(exc)))
    return entries


def sales_state(spark: SparkSession, root: str) -> tuple[str, int]:
    """The stored cursor of silver sales and the table version that belongs to
    it; the initial mark and -1 if nothing has been built."""
    try:
        states = spark.read.parquet(f"{root}/control/watermark")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return INITIAL_MARK, -1
    newest = states.agg(F.max(F.struct("version", "last_processed_ts"))).first()[0]
    return str(newest["last_processed_ts"]), newest["version"]


def _store_state(spark: SparkSession, root: str, mark: str, version: int) -> None:
    """Make a silver version the current one. This is the last step of every run:
    whatever a run wrote before is ignored and overwritten if it stops earlier."""
    state = spark.createDataFrame([("silver.sales", mark, version)],
                                  "table_name string, last_processed_ts string, version int")
    append_table(state.withColumn("last_processed_ts", F.col("last_processed_ts").cast("timestamp_ntz")),
                 f"{root}/control/watermark")


def _version_path(root: str, table: str, version: int) -> str:
    return f"{root}/{table}/version={version}"


def current_table(spark: SparkSession, root: str, table: str = "silver.sales") -> DataFrame:
    """Silver sales or their quarantine as of the last completed run."""
    return spark.read.parquet(_version_path(root, table, sales_state(spark, root)[1])).select(*SILVER_COLUMNS)


def _write_full(spark: SparkSession, bronze: DataFrame, root: str, version: int) -> list:
    """Write silver sales and quarantine of all given rows as one version."""
    chosen = cache(lambda: materialize(chosen_sales(bronze)))
    return _write_logged(spark, {"silver.sales": lambda: chosen().where("__valid").drop("__valid"),
                                 "silver.sales_quarantine": lambda: chosen().where("not __valid").drop("__valid")},
                         root, version)


def _load_all_sales(spark: SparkSession, bronze: DataFrame, root: str) -> list:
    """Write sales and quarantine; the cursor moves to the greatest bronze stamp once
    both are written, and stays where it was if one failed."""
    version = sales_state(spark, root)[1] + 1
    entries = _write_full(spark, bronze, root, version)
    if all(status == "SUCCESS" for _, status, _, _ in entries):
        top = bronze.agg(F.max("ingestion_timestamp")).first()[0]
        _store_state(spark, root, INITIAL_MARK if top is None else str(top), version)
    return entries


def load_sales(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Write silver sales and their quarantine under ``root``; return the log rows, also appended."""
    at = datetime.now()
    return _append_log(spark, f"{root}/control/silver_logs", None, at, _load_all_sales(spark, bronze, root))


def load_dimension(spark: SparkSession, name: str, frame: DataFrame, root: str) -> DataFrame:
    """Replace the table ``name`` under ``root``, log its row count and return its rows."""
    at = datetime.now()
    entries = _write_logged(spark, {name: frame}, root)
    require_success(_append_log(spark, f"{root}/control/silver_logs", None, at, entries))
    return spark.read.schema(frame.schema).parquet(f"{root}/{name}")


def build_silver(spark: SparkSession, bronze: DataFrame, stores: DataFrame,
                 products: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Write silver sales, quarantine, stores and products, and return the run
    log (also appended)."""
    at = datetime.now()
    entries = _load_all_sales(spark, bronze, root) + _write_logged(spark, {
        "silver.stores": lambda: silver_stores_frame(stores),
        "silver.products": lambda: silver_products_frame(products),
    }, root)
    return _append_log(spark, f"{root}/control/silver_logs", run_id, at, entries)


def build_gold(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the four marts from the stored silver tables; return the run log."""
    at = datetime.now()

    def sales():
        return current_table(spark, root)

    entries = _write_logged(spark, {
        "gold.daily_sales": lambda: daily_sales_frame(sales()),
        "gold.product_performance": lambda: product_performance_frame(
            sales(), spark.read.parquet(f"{root}/silver.products")),
        "gold.store_revenue": lambda: store_revenue_frame(
            sales(), spark.read.parquet(f"{root}/silver.stores")),
        "gold.monthly_revenue": lambda: monthly_revenue_frame(sales()),
    }, root)
    return _append_log(spark, f"{root}/control/gold_logs", run_id, at, entries)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full silver run into a fresh folder; returns its log rows."""
    root = new_run_dir(spark, "retail")
    return build_silver(spark, read_table(spark, data_dir, "txn_bronze"),
                        read_table(spark, data_dir, "store_master"),
                        read_table(spark, data_dir, "product_master"), root)


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full silver then gold run into a fresh folder; returns the gold log rows."""
    root = new_run_dir(spark, "retail")
    build_silver(spark, read_table(spark, data_dir, "txn_bronze"),
                 read_table(spark, data_dir, "store_master"),
                 read_table(spark, data_dir, "product_master"), root)
    return build_gold(spark, root)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land sales under the declared schema (appended, unchanged), replace
    bronze products and stores, and return one log row per load."""
    root = new_run_dir(spark, "retail")
    landed = read_table(spark, data_dir, "txn_bronze")
    sales = landed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA])
    append_table(sales, f"{root}/bronze.sales")
    overwrite_table(read_table(spark, data_dir, "product_master"), f"{root}/bronze.products")
    overwrite_table(read_table(spark, data_dir, "store_master"), f"{root}/bronze.stores")
    written = spark.read.parquet(f"{root}/bronze.sales")
    loads = (written.groupBy("source_file", "ingestion_timestamp")
             .agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
             .select(F.lit("bronze.sales").alias("table_name"), "source_file",
                     "ingestion_timestamp", "record_count"))
    dims = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
        .select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("source_file"),
                F.lit(None).cast("timestamp_ntz").alias("ingestion_timestamp"), "record_count")
        for name in ("bronze.products", "bronze.stores")
    ]
    log = loads.unionByName(dims[0]).unionByName(dims[1]) \
        .withColumn("status", F.lit("SUCCESS"))
    append_table(log, f"{root}/control/bronze_logs")
    return spark.read.parquet(f"{root}/control/bronze_logs")


# --------------------------------------------------------------------------- incremental

def upsert_increment(spark: SparkSession, bronze: DataFrame, root: str,
                     until: str | None = None, by_load: bool = True) -> dict:
    """Apply the bronze loads stamped after the stored cursor (and at most
    ``until``) to silver sales and quarantine, then advance the cursor.

    With ``by_load`` the result equals one merge per load stamp in ascending
    order; otherwise all loads form one batch. In a batch one row per id is chosen.
    Valid rows replace silver rows with the same non-NULL id, so a later invalid
    correction leaves the older valid row; invalid ones are added to quarantine
    unless an equal row is already there; NULL ids never match. Both tables are
    written as a new version, which the cursor, stored last, makes current: a run
    that stopped anywhere can be repeated without losing or doubling rows.
    """
    mark, version = sales_state(spark, root)
    cond = F.col("ingestion_timestamp") > F.lit(mark).cast("timestamp_ntz")
    if until is not None:
        cond = cond & (F.col("ingestion_timestamp") <= F.lit(until).cast("timestamp_ntz"))
    batch = bronze.where(cond)
    top = batch.agg(F.max("ingestion_timestamp"), F.count(F.lit(1))).first()
    if top[1] == 0:
        return {"new_rows": 0, "mark": mark}

    chosen = (latest_per_key(batch, ["ingestion_timestamp", "transaction_id"], [F.lit(0)]) if by_load
              else latest_sale_per_transaction(batch))
    derived = materialize(derive_silver_columns(chosen).withColumn(
        "__valid", F.coalesce(valid_sale(), F.lit(False))))
    valid = derived.where("__valid").drop("__valid")
    keyed = latest_per_key(valid.where(F.col("transaction_id").isNotNull()),
                           ["transaction_id"], ["bronze_ingestion_timestamp"])
    incoming = keyed.unionByName(valid.where(F.col("transaction_id").isNull()))
    rejects = derived.where(~F.col("__valid")).drop("__valid")

    if version < 0:
        merged, held = incoming, rejects.limit(0)
    else:
        merged = merge_upsert(current_table(spark, root), incoming, "transaction_id")
        held = current_table(spark, root, "silver.sales_quarantine")
    overwrite_table(merged, _version_path(root, "silver.sales", version + 1))
    compare = [c for c in SILVER_COLUMNS if c != "silver_processing_timestamp"]
    fresh = (rejects.select(*compare).subtract(held.select(*compare))
             .withColumn("silver_processing_timestamp", F.current_timestamp()).select(*SILVER_COLUMNS))
    overwrite_table(held.select(*SILVER_COLUMNS).unionByName(fresh),
                    _version_path(root, "silver.sales_quarantine", version + 1))
    _store_state(spark, root, str(top[0]), version + 1)

    # One log row per load, with the valid rows that it brought.
    loads = (derived.groupBy("bronze_ingestion_timestamp").agg(F.count_if("__valid").alias("n"))
             .orderBy("bronze_ingestion_timestamp").collect())
    at = datetime.now()
    log = spark.createDataFrame([(uuid.uuid4().hex, "silver.sales", "SUCCESS", at, row["n"], None) for row in loads],
                                LOG_SCHEMA)
    append_table(log, f"{root}/control/silver_logs")
    return {"new_rows": top[1], "mark": str(top[0])}


def start_incremental(spark: SparkSession, bronze: DataFrame, root: str, mark: str) -> None:
    """Initial full load of everything stamped at or before ``mark``."""
    initial = bronze.where(F.col("ingestion_timestamp") <= F.lit(mark).cast("timestamp_ntz"))
    version = sales_state(spark, root)[1] + 1
    failed = [error for _, _, _, error in _write_full(spark, initial, root, version) if error]
    if failed:
        raise RuntimeError(failed[0])
    _store_state(spark, root, mark, version)


def incremental_upsert(spark: SparkSession, data_dir: str,
                       start_mark: str = "2024-07-01 00:00:00") -> DataFrame:
    """Full load up to ``start_mark``, then one incremental run over every later
    load; returns the final silver sales."""
    root = new_run_dir(spark, "retail_incremental")
    bronze = read_table(spark, data_dir, "txn_bronze")
    start_incremental(spark, bronze, root, start_mark)
    upsert_increment(spark, bronze, root)
    return current_table(spark, root)


def watermark_advance(spark: SparkSession, data_dir: str,
                      mark: str | None = "2024-12-01 00:00:00") -> DataFrame:
    """Take the bronze rows stamped strictly after the stored ``mark`` into silver,
    store the mark that follows them, and return it with the number of rows taken.
    The mark is a literal, so the filter is pushed into the Parquet scan."""
    root = new_run_dir(spark, "retail_watermark")
    if mark is not None:
        _store_state(spark, root, mark, -1)
    done = upsert_increment(spark, read_table(spark, data_dir, "txn_bronze"), root)
    return spark.createDataFrame([("silver.sales", done["mark"], done["new_rows"])],
                                 "table_name string, last_processed_ts string, new_rows bigint") \
        .withColumn("last_processed_ts", F.col("last_processed_ts").cast("timestamp_ntz"))


def _finished_runs(spark: SparkSession, root: str) -> set[int]:
    """Numbers of the refresh runs whose report is written."""
    try:
        return {row.run for row in spark.read.parquet(f"{root}/control/refresh_logs").select("run").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def refresh_layers(spark: SparkSession, bronze: DataFrame, stores: DataFrame, products: DataFrame, root: str,
                   until: Sequence[str | None]) -> DataFrame:
    """Run the retail layers under ``root`` once per point in time in ``until``: the
    first run loads everything so far, each later one merges what has landed since,
    and all rebuild the four marts. Returns rows and revenue of each table after each run.

    The report of a run is its last step. Called again with the same ``root`` after a
    stop, finished runs are skipped and the one that stopped is repeated: sales that
    it had already merged lie before the stored mark, so nothing is merged twice."""
    finished = _finished_runs(spark, root)
    for run, stamp in enumerate(until, 1):
        if run in finished:
            continue
        load_dimension(spark, "silver.stores", silver_stores_frame(stores), root)
        load_dimension(spark, "silver.products", silver_products_frame(products), root)
        if run == 1 and stamp is not None:
            start_incremental(spark, bronze, root, stamp)
        else:
            upsert_increment(spark, bronze, root, until=stamp, by_load=False)
        require_success(build_gold(spark, root))
        tables = {name: current_table(spark, root, name) for name in SALES_TABLES}
        tables |= {name: spark.read.parquet(f"{root}/{name}") for name in GOLD_MARTS}
        totals = [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                            F.sum("total_amount_usd" if name in SALES_TABLES else "total_revenue_usd").alias("revenue_usd"))
                  for name, table in tables.items()]
        # One file, so that the report appears whole or not at all.
        overwrite_table(reduce(DataFrame.unionByName, totals).coalesce(1), f"{root}/control/refresh_logs/run={run}")
    return spark.read.parquet(f"{root}/control/refresh_logs").select("run", "table_name", "row_count", "revenue_usd")


def scheduled_refresh(spark: SparkSession, data_dir: str,
                      until: tuple[str | None, ...] = ("2024-07-01 00:00:00", "2024-10-01 00:00:00", None),
                      root: str | None = None) -> DataFrame:
    """Recurring runs on one shared silver table. Give the ``root`` of an earlier
    call to resume it; without one, the runs start in a fresh folder."""
    return refresh_layers(spark, read_table(spark, data_dir, "txn_bronze"), read_table(spark, data_dir, "store_master"),
                          read_table(spark, data_dir, "product_master"), root or new_run_dir(spark, "retail_refresh"), until)
