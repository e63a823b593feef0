"""Scans of landed files: dated landing folders and CSV folders whose files
list their columns in different orders. The rows are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from strata.sources.files import csv_directory_scan, dated_landing_scan


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dated_landing_scan_reads_range_in_one_scan(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    for day, qty in (("20250101", 1), ("20250102", 2), ("20250105", 5)):
        _write(f"{base}/orders/orders_{day}.json",
               json.dumps([{"order_id": f"o{qty}", "quantity": qty}]))
        _write(f"{base}/customers/customers_{day}.csv", f"customer_id,country\nc{qty},US\n")
    orders = dated_landing_scan(spark, base, "orders", "2025-01-01", "2025-01-02",
                                "order_id string, quantity int")
    got = sorted((r.order_id, str(r.batch_date)) for r in orders.collect())
    assert got == [("o1", "2025-01-01"), ("o2", "2025-01-02")]
    customers = dated_landing_scan(spark, base, "customers", "2025-01-02", "2025-01-31",
                                   "customer_id string, country string")
    assert sorted(r.customer_id for r in customers.collect()) == ["c2", "c5"]


def test_csv_directory_scan_aligns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csvdir-")
    _write(f"{folder}/a_2020.csv", "school_id,grade,score\nS1,1,10.5\nS2,2,\n")
    _write(f"{folder}/b_2021.csv", "score,school_id\n7.0,S3\n")
    _write(f"{folder}/notes.txt", "not a csv file\n")
    schema = StructType([StructField("school_id", StringType()), StructField("grade", IntegerType()),
                         StructField("score", DoubleType()), StructField("source_file", StringType())])
    rows = sorted(tuple(r) for r in csv_directory_scan(spark, folder, schema).collect())
    assert rows == [("S1", 1, 10.5, "a_2020.csv"), ("S2", 2, None, "a_2020.csv"),
                    ("S3", None, 7.0, "b_2021.csv")]


def test_csv_directory_scan_needs_files(spark):
    folder = tempfile.mkdtemp(prefix="csvdir-empty-")
    _write(f"{folder}/readme.txt", "nothing here\n")
    schema = StructType([StructField("x", StringType()), StructField("source_file", StringType())])
    with pytest.raises(FileNotFoundError):
        csv_directory_scan(spark, folder, schema)
