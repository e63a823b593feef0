"""Taxi layer counts on rides made up for this test."""

from __future__ import annotations

import pytest

from strata.plans import taxi


@pytest.mark.parametrize("times, weeks", [(["2024-01-02", None, None], 2), (["2024-01-02", "2024-01-12"], 2), ([None], 1), ([], 0)])
def test_weeks_equal_the_rows_of_the_weekly_table(spark, tmp_path, times, weeks):
    rows = spark.createDataFrame([(k, time) for k, time in enumerate(times)], "id long, time string").selectExpr(
        "id", "cast(time as timestamp_ntz) as pickup_datetime", "10D as fare_amount", "2D as trip_distance", "1 as passenger_count",
        "0D as pickup_longitude", "0D as pickup_latitude")
    rows.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    assert taxi.layer_counts(spark, str(tmp_path)).first()["weeks"] == weeks
    assert taxi.weekly_stats(spark, str(tmp_path)).count() == weeks
