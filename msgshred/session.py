"""Session settings and the shared work folder.

Jobs that stream, publish or merge need durable folders: checkpoints, message
stores, ledgers. They live under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which is shared storage that every executor can
reach. Without that setting they live in the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster deployment passes them at submit time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Documents reach a few hundred KB; smaller Arrow batches bound a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "msgshred", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings this library is written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` when the session names one, else a checkpoint
    folder set on the context, else a folder in the session's warehouse, which
    all executors can reach as well.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not named:
        named = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return named.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
