"""Where jobs keep intermediate and output data.

Jobs that must cut lineage or write tables use the shared folder that the cluster
names in ``spark.checkpoint.dir``. It is read from the session. Only a local session
without that setting gets a private folder of its own; on a cluster the setting is
required, because a machine-local folder is invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output."""
    configured = spark.conf.get(_SETTING, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vitrine-")
        spark.conf.set(_SETTING, folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"{_SETTING} is not set: name a folder that every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"
