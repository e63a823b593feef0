"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB connection with the input tables registered as views."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from strata.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _fmt(v) -> str:
    if v is None:
        return "None"
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) or type(v).__name__ in ("Decimal", "float64", "float32"):
        x = float(v)
        return "0" if x == 0 else f"{x:.7e}"
    if type(v).__name__ in ("int64", "int32", "int"):
        return str(int(v))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_localize(None) if ts.tzinfo else ts)
    return str(v)


def canonical(frame: pd.DataFrame, ignore: tuple[str, ...] = ()) -> list[tuple]:
    """Rows as sorted tuples of text, floats to 8 significant digits."""
    cols = [c for c in frame.columns if c not in ignore]
    rows = [tuple(_fmt(v) for v in row) for row in frame[cols].itertuples(index=False)]
    return sorted(rows)


def close_rows(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            try:
                fx, fy = float(x), float(y)
            except ValueError:
                return False
            if not math.isclose(fx, fy, rel_tol=rel, abs_tol=1e-9):
                return False
    return True


def assert_matches_sql(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got, ignore), canonical(want, ignore)
    assert len(a) == len(b), (len(a), len(b))
    assert close_rows(a, b), next(((x, y) for x, y in zip(a, b) if x != y), None)
