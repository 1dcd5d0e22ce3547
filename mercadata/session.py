"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps, adaptive execution so
# joins against small dimensions become broadcasts only after their real size is measured, and
# skewed shuffle partitions (hot sellers, products and postal prefixes) are split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WORK_DIR_KEY = "mercadata.work.dir"
RUN_ID_KEY = "mercadata.run.id"


def build_session(master: str | None = "local[*]", app_name: str = "mercadata", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings; extra keyword pairs override them.

    ``master=None`` leaves the master to ``spark-submit`` or the cluster's defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, layers written by jobs and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    temporary folder of its own; a cluster session without one is an error, because a folder on
    one machine's disk is not visible to the executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    own = spark.conf.get(WORK_DIR_KEY, None)
    if own:
        return own
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    own = tempfile.mkdtemp(prefix="mercadata-")
    spark.conf.set(WORK_DIR_KEY, own)
    spark.sparkContext.setCheckpointDir(own + "/checkpoints")
    return own


def run_dir(spark: SparkSession) -> str:
    """A folder unique to this session inside the shared work folder."""
    run_id = spark.conf.get(RUN_ID_KEY, None)
    if run_id is None:
        run_id = uuid.uuid4().hex[:12]
        spark.conf.set(RUN_ID_KEY, run_id)
    return f"{work_dir(spark)}/runs/{run_id}"
