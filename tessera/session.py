"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    Adaptive query execution re-plans joins and shuffle partition counts at run
    time and splits skewed join partitions, which several reports rely on
    (one route, handle or movie can hold a large share of the rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    When it is unset and the session runs in local mode, a fresh local folder
    is created and set as the context's checkpoint folder, so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()  # chosen earlier in this application
    if not root:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if context is None or not (master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        return context.getCheckpointDir()
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session,
    which reads the checkpoint folder from the session setting itself."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)


def start_stream(spark: SparkSession, writer, state_partitions: int | None = None, rocksdb: bool = False):
    """Start a streaming query, optionally with its own number of state partitions and its state in RocksDB.

    A stream copies the session's settings when it starts and records them in its
    checkpoint on the first run, so they stay with the query across restarts; the
    session keeps its own.
    """
    own = {}
    if state_partitions:
        own["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb:
        own[STATE_STORE_CONF] = ROCKSDB_PROVIDER
    previous = {key: spark.conf.get(key, None) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
