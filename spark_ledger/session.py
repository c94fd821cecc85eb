"""Session helpers: recommended settings and the shared working folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, so that every executor sees
them and a lost executor never loses a written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spark-ledger") -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local-mode session without one, a fresh folder is created and set,
    because there the local disk is the only disk.  A cluster session must
    name its own shared folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-ledger-"))
        return spark.sparkContext.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder path under the checkpoint folder that no earlier run used."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
