"""Session settings and the shared folder where jobs write their tables.

Jobs write reports, histories and models under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  The setting is read
from the session; only a local session without one gets a fresh folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; a cluster may tune the sizes further.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starsmith", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a new one."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # Set on the session after the context started: DataFrame.checkpoint needs it too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="starsmith-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/starsmith-runs/{job}/{uuid.uuid4().hex}"
