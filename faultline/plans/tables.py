"""Loading the domain tables from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.versions import current_telemetry

DOMAIN_TABLES = ("telemetry", "fault_dataset", "raw_lines", "csv_lines", "fault_catalog")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def current(spark: SparkSession, folder: str, shared: bool = False) -> DataFrame:
    """Current telemetry: the feed resolved to one row per engine cycle.

    ``shared`` stores the result in the shared checkpoint folder, for jobs whose plan reads it in
    several branches, so the version resolution runs once.
    """
    cur = current_telemetry(load(spark, folder, "telemetry"))
    if shared:
        from faultline.session import stored

        return stored(cur)
    return cur


def output_folder(spark: SparkSession, name: str) -> str:
    """Where a job writes: ``faultline.output.dir`` if set, else a fresh folder under the
    shared checkpoint directory."""
    import uuid

    from faultline.session import work_folder

    base = spark.conf.get("faultline.output.dir", None)
    if base:
        return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    return work_folder(spark, name)
