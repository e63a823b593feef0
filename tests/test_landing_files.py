"""Landing files to typed staging tables. All file contents are made up for these tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from strata.plans.landing_files import MissingColumnError, load_landing_files
from strata.sources.files import csv_headers

CUSTOMERS = "customer_id,first_name,last_name,email,signup_date,country\n"
ORDER = ('{"order_id":"O%d","order_timestamp":"2025-01-02T03:04:05.000006","customer_id":null,"product_id":"P","quantity":2,'
         '"total_amount":12.50,"currency":"USD","status":"PAID"}\n')


@pytest.fixture
def landing(tmp_path):
    """The first day is complete, the second lacks products, the third has nothing."""
    files = {
        "customers/customers_20250101.csv": CUSTOMERS + 'C1, Zoë ,"O\'Neil, A.",,2024-12-31,DE\nC1,"",x,y,,\n',
        "customers/customers_20250102.csv": "country,signup_date,email,last_name,first_name,customer_id\nFR,2025-01-01,e,l,f,C2\n",
        "customers/customers_20250109.csv": CUSTOMERS + "C9,,,,,\n",
        "products/products_20250101.csv": "product_id,product_name,category,unit_price\n",
        "orders/orders_20250101.json": ORDER % 1 + ORDER % 1, "orders/orders_20250102.json": ORDER % 2}
    for name, text in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return tmp_path


def load(spark, folder):
    report = load_landing_files(spark, f"{folder}/landing", f"{folder}/staging", "2025-01-01", "2025-01-03", "till")
    return {(row["kind"], row["batch_date"].day): tuple(row)[2:] for row in report.collect()}


def test_report_and_staging(spark, landing):
    report = load(spark, landing)
    assert len(report) == 9
    assert report["customers", 1] == ("customers_20250101.csv", "LOADED", 2, 3, True)
    assert report["products", 1] == ("products_20250101.csv", "LOADED", 0, 0, True)
    assert report["orders", 1] == ("orders_20250101.json", "LOADED", 2, 2, True)
    assert report["products", 2] == ("products_20250102.csv", "MISSING", 0, 0, False)
    assert report["customers", 2] == ("customers_20250102.csv", "LOADED", 1, 0, False)
    assert all(report[kind, 3][1:] == ("MISSING", 0, 0, False) for kind in ("customers", "products", "orders"))

    customers = spark.read.parquet(f"{landing}/staging/stg_customers")
    rows = sorted((tuple(row)[:7] for row in customers.collect()), key=str)
    day = datetime.date
    assert rows == sorted([("C1", " Zoë ", "O'Neil, A.", None, day(2024, 12, 31), "DE", day(2025, 1, 1)),
                           ("C1", "", "x", "y", None, None, day(2025, 1, 1)),
                           ("C2", "f", "l", "e", day(2025, 1, 1), "FR", day(2025, 1, 2))], key=str)
    order = spark.read.parquet(f"{landing}/staging/stg_orders").where("order_id = 'O2'").first()
    assert order["total_amount"] == Decimal("12.50") and order["order_timestamp"].microsecond == 6
    assert order["source_system"] == "till" and order["ingestion_timestamp"] is not None


def test_a_second_load_replaces_the_first(spark, landing):
    load(spark, landing)
    assert load(spark, landing)["orders", 1][2] == 2
    assert spark.read.parquet(f"{landing}/staging/stg_orders").count() == 3


@pytest.mark.parametrize("name, text", [("products/products_20250102.csv", "product_id,product_name,category\nP,n,c\n"),
                                        ("orders/orders_20250103.json", '{"order_id":"O3"}\n')])
def test_a_file_without_a_declared_column_fails(spark, landing, name, text):
    (landing / "landing" / name).write_text(text)
    with pytest.raises(MissingColumnError, match=name.split("/")[1]):
        load(spark, landing)


def test_headers_of_many_files_need_one_job(spark, tmp_path):
    for k in range(60):
        (tmp_path / f"f{k}.csv").write_text(f'a,"b, {k}"\n1,2\n')
    spark.sparkContext.setJobGroup("headers", "headers")
    found = csv_headers(spark, [str(tmp_path)])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(found.values()) == sorted(("a", f"b, {k}") for k in range(60)) and len(jobs) <= 3
