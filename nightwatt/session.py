"""Session defaults and the shared folders a job writes to."""

from __future__ import annotations

import os
import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Session setting naming the root of the tables this library stores.
WAREHOUSE_CONF = "nightwatt.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "nightwatt",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions coalesce to the data actually seen, skewed
    join partitions (one municipal account holds a large share of all rows) are split,
    and small join sides found at run time are broadcast. The session time zone is UTC
    because the report month is resolved from a UTC start time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``nightwatt.warehouse.dir``, else a sub-folder of
    the session's ``spark.sql.warehouse.dir`` (shared storage on a cluster)."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "nightwatt")


def source_tag(source_dir: str) -> str:
    """A short, stable folder name for the data of one source folder.

    Stores and stream checkpoints are kept apart per source, so that jobs reading
    different extract folders never share state.
    """
    base = source_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    digest = hashlib.blake2b(source_dir.rstrip("/").encode(), digest_size=4).hexdigest()
    return f"{safe}-{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse root is set as the
    checkpoint directory, so iterative jobs and streams always checkpoint to storage
    that survives the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(warehouse_root(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # sessions without a SparkContext (Spark Connect) checkpoint by conf
        pass
    return root


def new_run_id(now: datetime | None = None) -> str:
    """A sortable, unique id for one run: UTC start time then a random suffix."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be used by Python code."""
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
