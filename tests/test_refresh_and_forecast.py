"""Stored steps of the retail jobs, the summary document, sizes that follow the data, and the pass-rate forecast."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import table_ops
from strata.operators.ranking import bucket_bounds
from strata.plans import education, pos, retail
from strata.session import new_run_dir
from strata.sources.files import read_table
from tests.test_pipelines import DAY1, DAY2, SALES_COLS, _dimensions, _sale


def test_full_load_keeps_rejected_rows_and_logs_counts(spark):
    root = new_run_dir(spark, "test_load")
    bronze = spark.createDataFrame([_sale("a", 1, DAY1), _sale("b", 0, DAY1), _sale("c", 2, DAY2)], SALES_COLS)
    retail.load_sales(spark, bronze, root)
    assert [r.transaction_id for r in retail.current_table(spark, root, "silver.sales_quarantine").collect()] == ["b"]
    stores, _ = _dimensions(spark)
    retail.load_dimension(spark, "silver.stores", retail.silver_stores_frame(stores), root)
    logged = {r.table_name: (r.status, r.row_count) for r in spark.read.parquet(f"{root}/control/silver_logs").collect()}
    assert logged == {"silver.sales": ("SUCCESS", 2), "silver.sales_quarantine": ("SUCCESS", 1),
                      "silver.stores": ("SUCCESS", 1)}


def test_a_table_that_cannot_be_written_is_logged_and_raised(spark):
    root = new_run_dir(spark, "test_load")
    broken = _dimensions(spark)[0].withColumn("region", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(RuntimeError, match="unreadable"):
        retail.load_dimension(spark, "silver.stores", broken, root)
    assert spark.read.parquet(f"{root}/control/silver_logs").first().status == "FAILED"


@pytest.mark.parametrize("stopped_step", ["build_gold", "_store_state"])
def test_refresh_resumes_after_a_stop(spark, monkeypatch, stopped_step):
    bronze = spark.createDataFrame(
        [_sale("a", 1, DAY1), _sale("b", 0, DAY1), _sale("a", 3, DAY2), _sale("c", 2, DAY2), _sale(None, 4, DAY2)], SALES_COLS)
    until = ("2024-03-01 00:00:00", None)
    run = lambda root: sorted(map(tuple, retail.refresh_layers(spark, bronze, *_dimensions(spark), root, until).collect()))
    whole, resumed = new_run_dir(spark, "test_refresh"), new_run_dir(spark, "test_refresh")
    step, calls = getattr(retail, stopped_step), []

    def stops_in_second_run(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return step(*args)

    with monkeypatch.context() as patched:
        patched.setattr(retail, stopped_step, stops_in_second_run)
        with pytest.raises(RuntimeError, match="stopped"):
            run(resumed)
    assert run(resumed) == run(whole)
    assert run(resumed) == run(whole)  # nothing is left to do
    assert [r[2] for r in run(whole) if r[1] == "silver.sales"] == [1, 3]


def test_summary_document_has_all_sections(spark, small_dir):
    root = new_run_dir(spark, "test_report")
    tx = read_table(spark, small_dir, "pos_transactions")
    row = pos.write_summary_report(tx, root).first().asDict()
    document = json.loads(spark.read.text(f"{root}/summary").first().value)
    assert set(document) == set(row) and len(document) == 7
    assert len(document["high_value_transactions"]) == pos.high_value_frame(tx, 50.0).count() > 0
    assert all(len(day) == 10 and day[4] == "-" for day in document["daily_total_sales"] if day != "null")


def test_number_of_buckets_follows_the_rows(spark):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    assert bucket_bounds(rows, "v", 1000) == []
    bounds = bucket_bounds(rows, "v", 100)
    assert len(bounds) == 9
    assert max(np.diff([0, *bounds, 999])) <= 110
    assert bucket_bounds(rows.limit(0), "v") == []


def test_number_of_files_follows_the_bytes(spark, small_dir):
    table = read_table(spark, small_dir, "web_orders")
    size = table_ops.file_stats(spark, f"{small_dir}/web_orders.parquet").first().total_bytes
    assert table_ops.files_for(table) == 1
    assert table_ops.files_for(table, size // 3) == math.ceil(size / (size // 3))


def _school_years(rates):
    """Made-up enrolment rows with the columns that the forecast reads."""
    return pd.DataFrame(rates, columns=["school_id", "academic_year", "pass_percentage"])


FORECAST_COLS = "school_id string, academic_year int, pass_percentage double"


def test_forecast_beats_the_overall_mean_and_ignores_later_years(spark):
    draw = np.random.default_rng(5)
    level = 70 + 5 * draw.standard_normal(200)
    rows = _school_years([(f"s{i}", year, level[i] + 4 * draw.standard_normal())
                          for i in range(200) for year in range(2020 + i % 4, 2026)])
    got = education.pass_rate_forecast_frame(spark.createDataFrame(rows, FORECAST_COLS)).toPandas()
    past = rows[rows.academic_year < 2024]
    error = ((got.predicted_pass_rate - got.actual_pass_rate) ** 2).mean()
    assert len(got) == 200
    assert error <= 0.8 * ((past.pass_percentage.mean() - got.actual_pass_rate) ** 2).mean()

    changed = rows.assign(pass_percentage=rows.pass_percentage.where(rows.academic_year < 2024, 1.0))
    again = education.pass_rate_forecast_frame(spark.createDataFrame(changed, FORECAST_COLS).repartition(7)).toPandas()
    assert dict(zip(again.school_id, again.predicted_pass_rate)) == dict(zip(got.school_id, got.predicted_pass_rate))


def test_forecast_of_schools_with_little_history(spark):
    rows = [("known", 2023, 60.0), ("known", 2024, 62.0), ("unrated", 2023, None), ("unrated", 2024, 90.0),
            ("new", 2024, 50.0), ("closed", 2022, 70.0), (None, 2023, 1.0), (None, 2024, 1.0)]
    got = education.pass_rate_forecast_frame(spark.createDataFrame(rows, FORECAST_COLS))
    found = {r.school_id: r.predicted_pass_rate for r in got.collect()}
    assert set(found) == {"known", "unrated"}
    assert found["unrated"] == 65.0 and 60.0 <= found["known"] <= 65.0
    nothing = education.pass_rate_forecast_frame(spark.createDataFrame(rows[2:4], FORECAST_COLS)).first()
    assert nothing.predicted_pass_rate == 50.0
