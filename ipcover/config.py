"""Session settings and shared output folders.

Jobs that write intermediate or output tables without an explicit path put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach, in a fresh sub-folder per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings suggested for large runs; adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; fails when none is configured."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A single-machine session: a local folder is reachable by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ipcover-checkpoints-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/ipcover/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one result feeds several actions (so it is computed once) or
    where a fixed partitioning must survive lost executors; never a
    machine-local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
