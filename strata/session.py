"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every strata job expects: UTC wall clock, adaptive execution with
# skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    The checkpoint folder is shared by all executors on a cluster, so it is the
    first choice; otherwise the session's warehouse folder is used.
    """
    root = checkpoint_root(spark)
    if root:
        return f"{root}/strata"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/_strata"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse folders."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut ``df``'s lineage, so later branches of a plan read it instead of
    recomputing it: it is written to the shared work folder and read back."""
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
