"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach and which outlives any one executor. When the setting is
absent on a local-mode session (a single machine, as in tests), a fresh temporary folder
becomes the context's checkpoint folder, so later jobs and ``checkpoint()`` share it.
On a cluster the setting must be given.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder all executors share"
        )
    # The setting itself cannot change at runtime; the context's checkpoint folder can.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    base = shared_dir(spark)
    return _join(base, "salesmart", job, uuid.uuid4().hex)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/")] + list(parts))
    return os.path.join(base, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_join(shared_dir(spark), "salesmart", "checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder, so a lost executor
    recomputes from the checkpoint rather than from the start of the plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
