"""The shared working folder of a session: checkpoints, stream state and outputs.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs read it from the session. Only when it is unset (a local session, as in
tests) is a fresh local folder taken and set as the checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor reaches")
    local = tempfile.mkdtemp(prefix="fleetmetrics-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
