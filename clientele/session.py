"""Session helpers: building a session, the checkpoint folder and output folders.

Jobs that cut lineage or write results need a shared folder.  On a cluster it
is the one named by ``spark.checkpoint.dir``; this module only invents one
when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "clientele.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clientele") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh folder is
    made and registered; on a cluster a missing setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="clientele-ckpt-")
    sc.setCheckpointDir(root)
    return root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to a new folder on shared storage and read back.

    For results that are read several times.  Unlike a cached plan, the copy can't be mistaken for the current state of
    an input that has changed since, and it outlives the executors.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in any file system that Spark reads; none if nothing does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables, models and reports.

    ``clientele.output.dir`` when set, otherwise ``outputs`` under the
    checkpoint folder.
    """
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/outputs"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so nothing is ever overwritten or deleted."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
