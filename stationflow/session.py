"""Where jobs keep their own tables.

Jobs that write (history versions, facts, checkpoints of streaming queries and
of long lineages) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session has no such setting, as in a
local test session, is a private temporary folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="stationflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/stationflow/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the stored copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
