"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the SparkContext checkpoint directory), so every
executor sees the files and lineage can be cut by reading them back. Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="audiencelens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of a job."""
    return f"{shared_folder(spark)}/audiencelens/{job}-{uuid.uuid4().hex}"
