"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions
# (one movie holds about a tenth of all ratings, one user about 1%).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (deduplication keeps every distinct line) lives in
    # RocksDB on local disk rather than on the JVM heap; changelog
    # checkpointing uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or, failing that,
    the context's checkpoint folder). A session on this machine alone that names
    neither gets a new temporary folder.

    Jobs that cut lineage or keep streaming progress write below it, so it
    must be storage that every executor and the driver can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if re.fullmatch(r"local(\[[^\]]*\])?", sc.master):  # one machine: its own disk is shared by all
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an HDFS or object-store folder)")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera/{purpose}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out if "://" in base else os.path.normpath(out)
