"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Python functions get texts in batches of about this size; each batch is held several times, by Spark and by Python.
TEXT_BATCH = "4m"

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The session streams keep recent request ids on the executors' disks.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": TEXT_BATCH,
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kerbside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and micro-second Parquet timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Every rule works on UTC calendar days and months."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def bound_text_batches(spark: SparkSession) -> None:
    """Long texts reach Python functions in small batches, however many rows a batch may have."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and job outputs go below it. When the setting is missing, a
    local-mode session gets a fresh temporary folder; a cluster session
    must name a shared folder, since executors cannot see a driver-local one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="kerbside-")
    sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the scratch root."""
    return f"{scratch_root(spark)}/kerbside-out/{job}/{uuid.uuid4().hex}"
