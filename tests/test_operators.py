"""Edge cases of the operators, checked against brute-force answers on small
rows built here (including NULLs, ties and repeats)."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.scalar import (clip, iso_date_from_text, monday_of_week, title_case_runs,
                                     utc_timestamp_from_text)
from strata.operators.quantiles import exact_quantile
from strata.operators.ranking import rank_desc
from strata.operators.relational import drop_last_rows, latest_per_key, merge_upsert
from strata.operators.table_ops import delete_where, update_where


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([("\tnorth-EAST vale  ",), ("  lakeside",), (None,), ("ÉCOLE nord",)],
                               "d string")
    out = [r[0] for r in df.select(title_case_runs(F.regexp_replace("d", r"(?U)^\s+|\s+$", "")))
           .collect()]
    assert out == ["North-East Vale", "Lakeside", None, "École Nord"]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (120.0,), (50.0,)], "x double")
    assert [r[0] for r in df.select(clip("x", 0.0, 100.0)).collect()] == [None, 0.0, 100.0, 50.0]


def test_text_parsing(spark):
    df = spark.createDataFrame([("2024-01-07 10:00:00",), ("2024-01-07T10:00:00",),
                                ("07/01/2024 10:00",), ("",), (None,), ("2024-02-30 10:00:00",)],
                               "s string")
    got = [r[0] for r in df.select(utc_timestamp_from_text("s")).collect()]
    assert got[0] == got[1] and got[0] is not None
    assert got[2:] == [None, None, None, None]
    days = spark.createDataFrame([("2025-10-10",), ("10/10/2025",), ("2025-02-30",), ("x",),
                                  (None,)], "s string")
    assert [r[0] is not None for r in days.select(iso_date_from_text("s")).collect()] == \
        [True, False, False, False, False]


def test_monday_of_week(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 7, 23, 0),), (datetime(2024, 1, 1, 0, 0),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(monday_of_week("t")).collect()]
    assert got == [datetime(2024, 1, 1), datetime(2024, 1, 1)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_rank_desc_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 9.0, 9.0, 7.0] + [rng.random()]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, s double").repartition(partitions)
    got = rank_desc(df, "s", by=["g"], out="r", bucket_rows=3).select("g", "s", "r").toPandas()
    for _, row in got.iterrows():
        same = [s for g, s in rows if g == (row.g if isinstance(row.g, str) else None)]
        scored = [s for s in same if s is not None]
        if pd.isna(row.s):
            want = 1 + len(scored)
        else:
            want = 1 + sum(1 for s in scored if s > row.s)
        assert row.r == want


def test_rank_ties_skip(spark):
    df = spark.createDataFrame([(9.0,), (9.0,), (7.0,)], "s double")
    assert sorted(r[0] for r in rank_desc(df, "s", out="r").select("r").collect()) == [1, 1, 3]


@pytest.mark.parametrize("q", [0.25, 0.5])
def test_exact_quantile_matches_pandas(spark, q):
    rng = random.Random(7)
    rows = [(rng.randint(1, 3), rng.choice([None, rng.randint(0, 20) / 2])) for _ in range(500)]
    rows += [(4, 1.0), (4, 2.0), (4, 4.0), (4, 10.0), (5, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.quantile for r in exact_quantile(df, "v", q, by=["g"], bucket_rows=2).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"])
    want = frame.dropna().groupby("g")["v"].quantile(q).to_dict()
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g])
    if q == 0.5:
        assert got[4] == 3.0
    else:
        assert got[4] == 1.75


def test_latest_per_key_null_order_newest(spark):
    df = spark.createDataFrame([("o1", 1, "a"), ("o1", None, "b"), ("o2", 5, "c"), ("o2", 3, "d"),
                                (None, 1, "e"), (None, 2, "f")], "k string, t int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t"], null_order_newest=True).collect()}
    assert got == {"o1": "b", "o2": "c", None: "f"}


def test_merge_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), (None, 20), ("c", 30)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in merge_upsert(target, source, "k").collect())
    assert got == [("", 2), ("", 20), ("a", 10), ("b", 3), ("c", 30)]


def test_drop_last_rows_counts_repeats(spark):
    rows = [(1, "x"), (2, "y"), (3, "z"), (3, "z"), (3, "z"), (4, "w")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = sorted(tuple(r) for r in drop_last_rows(df, "id", 3).collect())
    assert got == [(1, "x"), (2, "y"), (3, "z")]
    assert drop_last_rows(df, "id", 10).count() == 0


def test_update_and_delete_keep_rows_with_null_condition(spark):
    df = spark.createDataFrame([(100.0, "CREATED"), (None, "CREATED"), (300.0, None)],
                               "amount double, status string")
    upd = update_where(df, F.col("amount").between(50, 200), {"status": F.lit("CANCELLED")})
    assert [r.status for r in upd.collect()] == ["CANCELLED", "CREATED", None]
    kept = delete_where(df, F.col("amount") < 210)
    assert kept.count() == 2


def test_ranks_when_a_third_of_the_scores_is_missing(spark):
    df = spark.createDataFrame([(float(i % 20) if i % 3 else None,) for i in range(90)], "s double")
    scores = [r.s for r in df.collect()]
    known = [s for s in scores if s is not None]
    want = sorted(1 + (len(known) if s is None else sum(k > s for k in known)) for s in scores)
    assert sorted(r.r for r in rank_desc(df, "s", out="r", bucket_rows=3).collect()) == want
    empty = df.where("s is null")
    assert {r.r for r in rank_desc(empty, "s", out="r").collect()} == {1}
