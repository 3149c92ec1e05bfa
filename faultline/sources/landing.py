"""Telemetry text files from a landing folder, each loaded once.

Every run is a Structured Streaming query over the folder that ends when it has read what is there.
Its checkpoint records the files that have been loaded, and a batch that is run again after a stop
replaces its own output. Long files are read in pieces by many tasks: the lines of each piece are
counted, and the counts of the pieces before it give each line its number.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.schema import TELEMETRY_SCHEMA
from faultline.sources.whitespace import parse_with_quarantine

PIECE = ["file_name", "piece"]


def relative_name(path: F.Column, folder: str) -> F.Column:
    """A file's path within ``folder``, from its address as Spark gives it."""
    inside = F.lit(re.sub(r"^\w+:/+", "/", folder).rstrip("/") + "/")
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.instr(plain, inside) + F.length(inside), F.length(plain))


def numbered(lines: DataFrame) -> DataFrame:
    """file_name, line_no (from 1) and line, from lines that carry file_name and piece.

    ``piece`` is where a task began to read the file. The lines are read twice, once to be counted;
    both times Spark cuts the same files into the same pieces.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    pieces = placed.groupBy(*PIECE).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(*PIECE, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(shifts, PIECE).select("file_name", (F.col("at") + F.col("shift")).cast("bigint").alias("line_no"), "line")


def load_new_files(spark: SparkSession, folder: str, target: str) -> None:
    """Load the files of ``folder`` that no earlier run into ``target`` has loaded.

    Good lines go to ``telemetry``, bad ones with a reason to ``quarantine``, blank ones nowhere.
    Only a line feed ends a line. Files must land whole, and are not read again if they change.
    """
    files = spark.readStream.schema("value string").format("text").option("lineSep", "\n")
    files = files.option("recursiveFileLookup", "true").option("maxFileAge", "36500d").load(folder)
    lines = files.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("value").alias("line"),
    )

    def load(batch: DataFrame, number: int) -> None:
        good, bad = parse_with_quarantine(numbered(batch))
        good.write.mode("overwrite").parquet(f"{target}/telemetry/batch={number}")
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/batch={number}")

    query = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{target}/loaded_files")
    query.trigger(availableNow=True).start().awaitTermination()


def loaded(spark: SparkSession, target: str) -> DataFrame:
    """All good lines loaded so far: file_name, line_no and the typed telemetry columns."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TELEMETRY_SCHEMA)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/telemetry")
    schema = f"file_name string, line_no bigint, {columns}"
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/telemetry").drop("batch")
