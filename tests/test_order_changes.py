"""The change feed of the orders table, and clustering on two columns."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from strata.operators import table_ops
from strata.plans import orders
from tests.conftest import data_root


def test_replaying_the_feed_gives_every_version(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(orders, "new_run_dir", lambda spark, job: str(tmp_path / job))
    feed = orders.change_feed(spark, os.path.join(data_root(), "odd")).collect()
    root, rows = str(tmp_path / "orders"), collections.Counter()
    history = {row["version"]: row for row in table_ops.history(spark, root).collect()}
    for version in range(5):
        own = [row for row in feed if row["version"] == version]
        for row in own:
            rows[tuple(row)[2:]] += 1 if row["change_type"] in ("insert", "update_after") else -1
        assert min(rows.values()) >= 0
        table = table_ops.read_version(spark, root, version)
        lacking = {c: F.lit(None).cast("string") for c in orders.EVOLVED_COLUMNS if c not in table.columns}
        expected = collections.Counter(tuple(row) for row in table.withColumns(lacking).select(*orders.EVOLVED_COLUMNS).collect())
        assert +rows == expected and expected
        assert sum(row["change_type"] != "update_before" for row in own) == history[version]["rows_affected"]


def test_a_filter_on_either_column_skips_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(orders, "new_run_dir", lambda spark, job: str(tmp_path / job))
    folder = os.path.join(data_root(), "sf0.01")
    written = orders.cluster_by_customer_and_time(spark, folder)
    source = spark.read.parquet(f"{folder}/web_orders.parquet")
    assert collections.Counter(map(tuple, written.collect())) == collections.Counter(map(tuple, source.collect()))
    day = F.to_date("order_timestamp")
    files = (spark.read.parquet(str(tmp_path / "orders" / "clustered")).groupBy("_metadata.file_path")
             .agg(F.count("*"), F.min("customer_id"), F.max("customer_id"), F.min(day), F.max(day)).collect())
    sizes = [row[1] for row in files]
    assert 8 <= len(files) <= 16 and max(sizes) <= 2 * sum(sizes) / len(sizes)
    for low, column in ((2, "customer_id"), (4, day)):
        values = [row[0] for row in source.select(column).distinct().collect()]
        read = sum(row[low] <= value <= row[low + 1] for value in values for row in files)
        assert read <= 0.6 * len(files) * len(values)
