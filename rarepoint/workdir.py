"""Where jobs keep checkpoints and stream state.

The folder comes from the session: ``spark.checkpoint.dir`` (or the SparkContext checkpoint
folder). On a cluster that must be a shared file system. Only a local-mode session without any
setting gets a fresh private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local-mode sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on a shared file system before running"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rarepoint-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
