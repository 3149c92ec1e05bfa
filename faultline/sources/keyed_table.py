"""A keyed table for upserts without a table format: one parquet folder per applied batch.

``merge(batch, batch_id)`` writes the batch's own newest row per key into ``batch=<id>``,
replacing that folder, so applying the same batch again leaves the table unchanged; a write
costs the batch, not the table. ``read()`` resolves every key to its newest version over all
batches (a map-side-combined aggregate), so applying batches in any order, or an older batch
after a newer one, gives the same table: an older version never replaces a newer one.

Keys compare null-safe (grouping treats null as a value). The version is a column or a struct
of columns; ``keep="first"`` keeps the oldest version instead, for first-arrival tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Stored bytes that a task resolves at most, about; larger tables are read in more parts than the session's.
PART_BYTES = 64 << 20


@dataclass
class KeyedTable:
    spark: SparkSession
    path: str
    keys: tuple
    version: tuple
    keep: str = "last"

    def _resolve(self, df: DataFrame) -> DataFrame:
        keys = list(self.keys)
        version = list(self.version)
        if len(version) == 1:
            from faultline.operators.versions import pick_version

            return pick_version(df, keys, version[0], self.keep)
        others = [c for c in df.columns if c not in keys and c not in version]
        packed = F.struct(*version, *others)
        pick = F.max(packed) if self.keep == "last" else F.min(packed)
        g = df.groupBy(*keys).agg(pick.alias("__v"))
        return g.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in df.columns])

    def merge(self, batch: DataFrame, batch_id) -> None:
        """Apply one batch; safe to repeat with the same id."""
        self._resolve(batch).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def merge_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Apply many batches at once, one per value of ``batch_col``, in a single job.

        Each batch is resolved on its own and written to its own folder (dynamic partition
        overwrite), which is the same as applying them one by one.
        """
        # Adaptive execution splits a large batch over several files and gives a small one a single file.
        resolved = self._resolve_per(rows, batch_col, list(self.keys)).hint("rebalance", "batch")
        (
            resolved.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )

    def _resolve_per(self, rows: DataFrame, batch_col: str, keys) -> DataFrame:
        cols = [c for c in rows.columns if c != batch_col]
        inner = KeyedTable(self.spark, self.path, tuple([batch_col] + keys), self.version, self.keep)
        out = inner._resolve(rows.select(batch_col, *cols))
        return out.withColumnRenamed(batch_col, "batch").select(*cols, "batch")

    def read(self, columns=None) -> DataFrame:
        """The current table: one row per key, its newest (or oldest) version."""
        try:
            raw = self.spark.read.parquet(self.path)
        except AnalysisException:
            raise FileNotFoundError(f"no batch has been applied to {self.path}") from None
        cols = columns or [c for c in raw.columns if c != "batch"]
        rows = raw.select(*cols)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        size = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        parts = size // PART_BYTES + 1
        if parts > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(parts, *self.keys)
        return self._resolve(rows)

    def compact_into(self, path: str) -> KeyedTable:
        """Write the current table as one batch to a new folder and return the table kept there.

        Later reads resolve that batch and the ones applied since, not the whole past. Versions are
        kept, so batches that arrive late or again still resolve as before. The old folder stays
        as it is. Stop writers before, and let them go on with the new folder.
        """
        self.read().write.parquet(f"{path}/batch=compacted")
        return KeyedTable(self.spark, path, self.keys, self.version, self.keep)

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).limit(0).collect()
            return True
        except AnalysisException:
            return False
