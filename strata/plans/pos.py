"""Point-of-sale reporting: cleaning, keyed totals, top products, slices,
profiling, and the nested summary document.

Input: ``pos_transactions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalar import format_date, iso_date_from_text
from strata.operators.quality import duplicate_row_count, null_mask
from strata.operators.quantiles import exact_quantiles
from strata.operators.relational import drop_last_rows, null_safe_join, top_k
from strata.session import materialize, new_run_dir
from strata.sources.files import read_table
from strata.sources.sinks import json_report, keyed_map

HIGH_VALUE_COLUMNS = ["transaction_id", "total", "store_id", "store_name"]

# Multipliers of the sale total for the derived price columns.
DISCOUNT_FACTOR = 0.9
PROFIT_FACTOR = 0.3


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_transactions")


def sales_by_store_frame(tx: DataFrame) -> DataFrame:
    return tx.groupBy("store_id").agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_sales"))


def sales_by_day_frame(tx: DataFrame) -> DataFrame:
    day = iso_date_from_text("date")
    return (tx.select(day.alias("sales_date"), "total").where(F.col("sales_date").isNotNull())
            .groupBy("sales_date").agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_sales")))


def sales_by_product_id_frame(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_sales")))


def usable_rows(tx: DataFrame) -> DataFrame:
    """Rows with a quantity, a readable date and a product id; ``date`` parsed."""
    return (tx.where(F.col("quantity").isNotNull())
            .withColumn("date", iso_date_from_text("date"))
            .where(F.col("date").isNotNull() & F.col("product_id").isNotNull()))


def sales_by_product_name_frame(tx: DataFrame) -> DataFrame:
    rows = usable_rows(tx)
    return (rows.where(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.sum("total").alias("total_sales")))


def avg_quantity_by_product_frame(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.avg("quantity").alias("avg_quantity")))


def high_value_frame(tx: DataFrame, above: float = 50.0) -> DataFrame:
    return tx.where(F.col("total") > F.lit(above)).select(*HIGH_VALUE_COLUMNS)


def clean_transactions_frame(tx: DataFrame) -> DataFrame:
    """Drop rows missing quantity, date or product; fill promo codes with the
    most frequent code (ties: the smallest); add discounted price and profit;
    drop exact repeats. The fill value is a scalar subquery, not a join."""
    rows = usable_rows(tx)
    commonest = top_k(rows.where(F.col("promo_code").isNotNull()).groupBy("promo_code").count(), 1,
                      [F.col("count").desc(), F.col("promo_code")]).select("promo_code").scalar()
    filled = rows.withColumn("promo_code", F.coalesce(F.col("promo_code"), commonest))
    return (filled.withColumns({
        "discounted_price": F.lit(DISCOUNT_FACTOR) * F.col("total"),
        "profit": F.lit(PROFIT_FACTOR) * F.col("total"),
    }).distinct())


def top_products_frame(clean: DataFrame, k: int = 5) -> DataFrame:
    per_name = (clean.where(F.col("product_name").isNotNull()).groupBy("product_name")
                .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    return top_k(per_name, k, [F.col("total_quantity").desc(), F.col("product_name")])


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_store_frame(_tx(spark, data_dir))


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_day_frame(_tx(spark, data_dir))


def sales_by_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_product_id_frame(_tx(spark, data_dir))


def sales_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_product_name_frame(_tx(spark, data_dir))


def avg_quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_quantity_by_product_frame(_tx(spark, data_dir))


def high_value_transactions(spark: SparkSession, data_dir: str, above: float = 50.0) -> DataFrame:
    return high_value_frame(_tx(spark, data_dir), above)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions_frame(_tx(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_products_frame(clean_transactions_frame(_tx(spark, data_dir)), k)


def date_range_total(spark: SparkSession, data_dir: str, first: str = "2025-10-10",
                     last: str = "2025-11-10") -> DataFrame:
    """Sum of totals of rows dated within ``[first, last]`` (0 when none)."""
    day = iso_date_from_text("date")
    tx = _tx(spark, data_dir)
    return (tx.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("range_total")))


def all_but_last(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every row except the last ``n`` by transaction id."""
    return drop_last_rows(_tx(spark, data_dir), "transaction_id", n)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_count(_tx(spark, data_dir))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_mask(_tx(spark, data_dir), keep=["transaction_id"])


def summary_report_frame(tx: DataFrame, above: float = 50.0) -> DataFrame:
    """The seven-section summary as one row.

    Keyed sections are maps whose size is bounded by the number of stores,
    products or days. The high-value list grows with the data, so ``above`` has to
    keep it small enough for one row.
    """
    by_store = sales_by_store_frame(tx).agg(keyed_map("store_id", "total_sales").alias("m"))
    sections = {
        "store_sales": by_store,
        "high_value_transactions": high_value_frame(tx, above).agg(
            F.sort_array(F.collect_list(F.struct(*HIGH_VALUE_COLUMNS))).alias("m")),
        "average_quantity_per_product": avg_quantity_by_product_frame(tx).agg(
            keyed_map("product_id", "avg_quantity").alias("m")),
        "product_sales": sales_by_product_name_frame(tx).agg(
            keyed_map("product_name", "total_sales").alias("m")),
        "daily_total_sales": sales_by_day_frame(tx).select(
            format_date("sales_date").alias("day"), "total_sales").agg(
            keyed_map("day", "total_sales").alias("m")),
        "total_by_store": by_store,
        "total_by_product": sales_by_product_id_frame(tx).agg(
            keyed_map("product_id", "total_sales").alias("m")),
    }
    cols = [section.select(F.col("m").alias(name)).scalar().alias(name)
            for name, section in sections.items()]
    return tx.sparkSession.range(1).select(*cols)


def sales_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summaries, write the document, and return it as one row."""
    return write_summary_report(_tx(spark, data_dir), new_run_dir(spark, "pos"))


def write_summary_report(tx: DataFrame, path: str, above: float = 50.0) -> DataFrame:
    """Write all seven sections as one JSON document (``{path}/summary``), dates as ISO
    text, and return it as one row. The high-value transactions, the only section that
    grows with the rows, are also written as JSON Lines for readers that want them one
    by one (``{path}/high_value_transactions``)."""
    report = materialize(summary_report_frame(tx, above))
    json_report(report, f"{path}/summary")
    (high_value_frame(tx, above).orderBy("transaction_id")
     .write.mode("overwrite").json(f"{path}/high_value_transactions"))
    return report


def basket_statistics_frame(tx: DataFrame) -> DataFrame:
    """Number, mean, spread, range and quartiles of the row totals of each store."""
    total = F.col("total")
    plain = tx.groupBy("store_id").agg(
        F.count(total).alias("baskets"), F.avg(total).alias("average_basket"), F.stddev_samp(total).alias("stddev_basket"),
        F.min(total).alias("min_basket"), F.max(total).alias("max_basket"))
    quartiles = exact_quantiles(tx, "total", {"lower_quartile": 0.25, "median_basket": 0.5, "upper_quartile": 0.75}, ["store_id"])
    return null_safe_join(plain, quartiles, ["store_id"], "left").select(
        "store_id", "baskets", "average_basket", "stddev_basket", "min_basket", "lower_quartile", "median_basket",
        "upper_quartile", "max_basket")


def basket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket statistics of every store, also of those without any total."""
    return basket_statistics_frame(_tx(spark, data_dir))


def row_lookup_frame(tx: DataFrame, transaction_id: int) -> DataFrame:
    """The last transaction by id, once, and every row of the given id."""
    last = top_k(tx, 1, [F.desc_nulls_last("transaction_id")]).select(F.lit("last").alias("pick"), "*")
    return last.unionByName(tx.where(F.col("transaction_id") == transaction_id).select(F.lit("id").alias("pick"), "*"))


def row_lookup(spark: SparkSession, data_dir: str, transaction_id: int = 501) -> DataFrame:
    """Single transactions: the last one, and those with a given id."""
    return row_lookup_frame(_tx(spark, data_dir), transaction_id)
