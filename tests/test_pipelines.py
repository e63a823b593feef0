"""Properties of whole jobs: layers reconcile, the incremental upsert equals
load-by-load merges, table versions behave, models and draws are repeatable."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.scalar import plain_number
from strata.operators import table_ops
from strata.plans import education, orders, retail, taxi
from strata.session import new_run_dir
from strata.sources.files import read_table

SALES_COLS = "transaction_id string, transaction_timestamp string, store_id string, " \
             "product_id string, quantity int, unit_price decimal(12,2), discount decimal(12,2), " \
             "currency string, ingestion_timestamp timestamp_ntz, source_system string, " \
             "source_file string"


def _sale(tid, qty, stamp, currency="USD", store="S1"):
    return (tid, "2024-03-01 10:00:00", store, "P1", qty, Decimal("10.00"), Decimal("1.00"),
            currency, stamp, "pos", f"sales_{stamp:%Y%m%d}.csv")


def test_valid_and_quarantine_partition_the_ids(spark, small_dir):
    bronze = read_table(spark, small_dir, "txn_bronze")
    silver = retail.silver_sales_frame(bronze)
    quarantine = retail.quarantine_frame(bronze)
    ids = bronze.select("transaction_id").distinct().count()
    assert silver.count() + quarantine.count() == ids
    assert silver.join(quarantine, "transaction_id").count() == 0


def test_incremental_equals_load_by_load(spark):
    t1, t2, t3 = datetime(2024, 3, 1), datetime(2024, 3, 2), datetime(2024, 3, 3)
    rows = [_sale("a", 1, t1), _sale("b", 2, t1), _sale("a", 5, t2),
            _sale("b", 0, t2),            # a later invalid correction keeps the older valid row
            _sale(None, 1, t2), _sale(None, 3, t3), _sale("c", 1, t3, currency="GBP"),
            _sale("a", 7, t3), _sale("a", 7, t3)]
    bronze = spark.createDataFrame(rows, SALES_COLS)
    stepwise, batched = new_run_dir(spark, "test_inc"), new_run_dir(spark, "test_inc")
    for root in (stepwise, batched):
        retail.start_incremental(spark, bronze, root, "2024-03-01 00:00:00")
    for stamp in ("2024-03-01 00:00:00", "2024-03-02 00:00:00", "2024-03-03 00:00:00"):
        retail.upsert_increment(spark, bronze, stepwise, until=stamp)
    retail.upsert_increment(spark, bronze, batched)
    assert retail.upsert_increment(spark, bronze, batched)["new_rows"] == 0

    def rows_of(root):
        return sorted((r.transaction_id or "", r.quantity)
                      for r in retail.current_table(spark, root).collect())

    assert rows_of(stepwise) == rows_of(batched)
    assert rows_of(batched) == [("", 1), ("", 3), ("a", 7), ("b", 2)]
    q = retail.current_table(spark, batched, "silver.sales_quarantine")
    assert q.where(F.col("transaction_id") == "c").count() == 1


DAY1, DAY2 = datetime(2024, 3, 1), datetime(2024, 3, 2)


def _dimensions(spark):
    return (spark.createDataFrame([("S1", "Shop", "North", "India")],
                                  "store_id string, store_name string, region string, country string"),
            spark.createDataFrame([("P1", "Pen", "Office", "Acme", 1.0)], "product_id string, product_name string, "
                                                                           "category string, brand string, standard_price double"))


def test_increment_follows_the_full_build_and_reaches_the_marts(spark):
    root = new_run_dir(spark, "test_shared")
    first = spark.createDataFrame([_sale("a", 1, DAY1), _sale("b", 2, DAY1)], SALES_COLS)
    retail.build_silver(spark, first, *_dimensions(spark), root)
    both = first.unionByName(spark.createDataFrame([_sale("b", 5, DAY2), _sale("c", 1, DAY2)], SALES_COLS))
    assert retail.upsert_increment(spark, both, root)["new_rows"] == 2
    retail.build_gold(spark, root)
    assert spark.read.parquet(f"{root}/gold.product_performance").first().total_quantity_sold == 7


def test_increment_starts_from_nothing_and_from_an_empty_build(spark):
    bronze = spark.createDataFrame([_sale("a", 1, DAY1), _sale("b", 0, DAY1)], SALES_COLS)
    fresh, built = new_run_dir(spark, "test_empty"), new_run_dir(spark, "test_empty")
    retail.build_silver(spark, bronze.limit(0), *_dimensions(spark), built)
    for root in (fresh, built):
        retail.upsert_increment(spark, bronze, root)
        assert [r.transaction_id for r in retail.current_table(spark, root).collect()] == ["a"]
        assert retail.current_table(spark, root, "silver.sales_quarantine").count() == 1


def test_repeating_an_increment_that_stopped_before_its_mark_doubles_nothing(spark, monkeypatch):
    root = new_run_dir(spark, "test_stop")
    bronze = spark.createDataFrame([_sale("a", 1, DAY1), _sale(None, 2, DAY2), _sale("x", 0, DAY2)], SALES_COLS)
    retail.start_incremental(spark, bronze, root, "2024-03-01 00:00:00")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(retail, "_store_state", stop)
        with pytest.raises(RuntimeError):
            retail.upsert_increment(spark, bronze, root)
    assert retail.current_table(spark, root).count() == 1
    retail.upsert_increment(spark, bronze, root)
    assert retail.current_table(spark, root).count() == 2
    assert retail.current_table(spark, root, "silver.sales_quarantine").count() == 1


def test_mark_stays_when_silver_cannot_be_written(spark):
    root = new_run_dir(spark, "test_failed")
    bronze = spark.createDataFrame([_sale("a", 1, DAY1)], SALES_COLS)
    broken = bronze.withColumn("quantity", F.raise_error(F.lit("unreadable")).cast("int"))
    log = {r.table_name: r for r in retail.build_silver(spark, broken, *_dimensions(spark), root).collect()}
    assert log["silver.sales"].status == "FAILED" and "unreadable" in log["silver.sales"].error_message
    assert log["silver.stores"].status == "SUCCESS"
    assert retail.sales_state(spark, root) == (retail.INITIAL_MARK, -1)


def test_fill_values_follow_a_replaced_input_file(spark, small_dir):
    """Rows changed by another program must not meet fill values of the old file."""
    folder = new_run_dir(spark, "test_fill")
    raw = read_table(spark, small_dir, "enrollment_files").where("grade = 3")
    results = []
    for score in (10.0, 90.0):
        frame = raw.limit(3).withColumn("avg_exam_score", F.when(F.monotonically_increasing_id() > 0, F.lit(score)))
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/enrollment_files.parquet")
        results.append({r.avg_exam_score for r in education.clean(spark, folder).collect()})
    assert results == [{10.0}, {90.0}]


def test_plain_numbers_keep_all_digits(spark):
    values = [0.12345678901234, 1e-12, 1e300, -2.50, 0.0, -0.0, 120.0, 1234567.891]
    frame = spark.createDataFrame([(v,) for v in values], "v double").select(plain_number("v").alias("t"))
    assert [r.t for r in frame.collect()] == ["0.12345678901234", "0.000000000001", "1" + "0" * 300, "-2.5", "0", "0", "120",
                                              "1234567.891"]


def test_taxi_layers_reconcile(spark, small_dir):
    counts = taxi.layer_counts(spark, small_dir).first()
    assert counts.flagged <= counts.raw and counts.gold_output <= 3
    assert counts.raw == taxi.raw_records(spark, small_dir).count()
    assert counts.weeks == taxi.weekly_stats(spark, small_dir).count()


def test_order_versions(spark, small_dir):
    root = new_run_dir(spark, "test_orders")
    t0 = orders.with_order_date(read_table(spark, small_dir, "web_orders"))
    orders.run_lifecycle(spark, t0, root)
    hist = {r.version: r for r in table_ops.history(spark, root).collect()}
    assert [hist[v].operation for v in range(5)] == ["WRITE", "UPDATE", "APPEND", "UPDATE",
                                                     "DELETE"]
    n = t0.count()
    assert hist[2].row_count == 2 * n
    v1 = table_ops.read_version(spark, root, 1)
    assert v1.where(F.col("status") == "CREATED").count() == 0 and v1.count() == n
    assert "payment_method" not in v1.columns
    latest = table_ops.read_version(spark, root)
    assert latest.where(F.col("amount") < 210).count() == 0
    assert latest.count() == hist[4].row_count


def test_partition_filter_prunes(spark, small_dir):
    plan = orders.partition_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan


def test_clustered_files_have_disjoint_ranges(spark, small_dir):
    rows = orders.cluster_by_customer(spark, small_dir, files=8)
    per_file = (rows.select("customer_id", F.col("_metadata.file_path").alias("f"))
                .groupBy("f").agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
                .orderBy("lo").collect())
    assert len(per_file) <= 8
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo


def test_seeded_indicators_ignore_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "enrollment_files")
    one = education.seeded_indicators_frame(raw.repartition(1)).exceptAll(
        education.seeded_indicators_frame(raw.repartition(5)))
    assert one.count() == 0
    stats = education.seeded_indicators_frame(raw).agg(F.min("pass_percentage"),
                                                       F.max("pass_percentage")).first()
    assert 65 <= stats[0] <= stats[1] <= 98


def test_importances_sum_to_100_and_find_signal(spark):
    import random
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        x = {f: rng.random() for f in education.GROWTH_FEATURES}
        rows.append((*x.values(), 5 * x["averagepassrate"] + 0.01 * rng.random()))
    cols = list(education.GROWTH_FEATURES) + ["enrollmentgrowth"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    out = education.enrollment_importance_frame(df).collect()
    assert abs(sum(r.importance for r in out) - 100.0) < 1e-6
    assert out[0].feature == "averagepassrate"


def test_ranking_ties_share_rank(spark, small_dir):
    ranked = education.school_ranking(spark, small_dir)
    rows = ranked.select("school_score", "overall_rank").collect()
    scored = [r.school_score for r in rows if r.school_score is not None]
    for r in rows:
        if r.school_score is not None:
            assert r.overall_rank == 1 + sum(1 for s in scored if s > r.school_score)
