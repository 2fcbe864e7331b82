"""Session helpers: building a session for local runs and locating shared work space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "countyflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach. Only when the session names none (local runs and tests) a
    fresh local folder is created and registered as the context's checkpoint folder;
    any other master raises an error then.
    ``spark.checkpoint.dir`` itself is a core setting that cannot change at run time.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not path and jdir.isDefined():
        path = jdir.get()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="countyflow-")
    if not jdir.isDefined():
        # DataFrame.checkpoint writes below the context's folder; point it at the same place
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
