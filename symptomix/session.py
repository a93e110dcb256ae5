"""Where jobs keep their outputs: a shared folder named by the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a local master with neither set, a fresh temporary folder is registered as the
    checkpoint dir, since there the local disk is the shared disk.  On a cluster a
    missing setting is an error: a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="symptomix-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/symptomix/{job}/{uuid.uuid4().hex}"
