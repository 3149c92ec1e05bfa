"""Session settings and shared work folders.

Jobs that cut lineage or stage output use folders under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), never a machine-local temporary folder, so a lost
executor can be replaced and its work re-read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configured(builder: SparkSession.Builder) -> SparkSession.Builder:
    """A session builder with the settings the jobs are planned for: adaptive execution
    (runtime broadcast of measured small sides, skew splitting, partition coalescing), UTC
    and Arrow transfer for the pandas UDFs."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session; raises when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/faultline/{name}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table to a work folder and read back, which also cuts its lineage.

    Columns are compressed and readers fetch only those that they need, so wide rows that several
    branches read take far less space than in a checkpoint. Order and partitions are not kept.
    """
    path = work_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
