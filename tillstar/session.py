"""Session helpers: a tuned local session for scripts and tests, and the
shared scratch folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tillstar.outputDir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillstar") -> SparkSession:
    """A single-machine session with adaptive execution, UTC time and no UI.

    On a cluster, build the session with the cluster's own settings instead;
    every job in this package only reads from the session it is given.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is. Only a local-mode session without one gets a fresh folder under
    the system temporary directory, since there every task shares one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Base folder for tables and exports written by the packaged jobs.

    ``spark.tillstar.outputDir`` wins when set; otherwise outputs go beside the
    checkpoints, in the shared folder the session already names.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint dir is a per-application subfolder; keep outputs beside it.
    return os.path.dirname(base) if "/" in base else base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
