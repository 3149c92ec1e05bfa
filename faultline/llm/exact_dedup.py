"""Exact duplicates found by a stream with keyed state on disk.

The state has one entry for each digest, never expires and lives in RocksDB: the largest
``doc_id`` seen with that digest, where its text is stored, and how many rows had it. Rows that
share a digest are then compared byte by byte with the stored text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.session import work_folder

#: State on disk, closed after each batch, so that idle partitions hold no files or memory.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
#: Size of the filter that keeps texts without a partner from being moved: 8 MB.
FILTER_BITS = 1 << 26


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, path: str, schema, state: str, digest=sha256, files_per_batch: int = 256) -> None:
    """Run all files under ``path`` that ``state`` hasn't seen through the keyed state.

    Each batch writes the entries that it changed to ``<state>/entries``. A batch that runs again
    after a failure writes the same folder again, so a restart changes nothing.
    """
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        folder, name = path.rstrip("/").rsplit("/", 1)
        first = spark.read.schema(schema).parquet(path).select("_metadata.file_name").first()
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        if first and first[0] == name:  # one file; streams read folders only
            rows = stream.option("recursiveFileLookup", "true").option("pathGlobFilter", name).parquet(folder)
        else:
            rows = stream.parquet(path)
        place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        entries = (
            rows.select(digest(normalised(F.col("text"))).alias("digest"), F.struct("doc_id", place.alias("place")).alias("last"))
            .groupBy("digest")
            .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("group_size"))
        )

        def write(batch: DataFrame, number: int) -> None:
            changed = batch.select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.place").alias("place"), "group_size")
            changed.write.mode("overwrite").parquet(f"{state}/entries/batch={number}")

        query = entries.writeStream.outputMode("update").option("checkpointLocation", f"{state}/progress")
        query.trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def current_entries(spark: SparkSession, state: str) -> DataFrame:
    """The newest entry of each digest: keep_id, place and group_size."""
    schema = "digest string, keep_id bigint, place struct<file:string,row:bigint>, group_size bigint, batch bigint"
    rows = spark.read.schema(schema).parquet(f"{state}/entries")
    newest = F.max_by(F.struct("keep_id", "place", "group_size"), "batch")
    return rows.groupBy("digest").agg(newest.alias("e")).select("digest", "e.*")


def _with_likely_hit(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows whose digest may be among ``hits``: all that are, and a few others.

    A bitmap of set size, broadcast, tells; so the texts of rows without a partner stay put.
    """
    number = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS)) + 1
    bitmap = hits.groupBy(F.bitmap_bucket_number(number).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))
    rows = rows.withColumn("_part", F.bitmap_bucket_number(number)).join(F.broadcast(bitmap), "_part")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return rows.filter(F.call_function("getbit", byte, (place % 8).cast("int")) == 1).drop("_part", "_bits")


def deduplicate(spark: SparkSession, path: str, state: str | None = None, digest=sha256) -> DataFrame:
    """Every row of the Parquet table at ``path`` with the row that stays for its text.

    Texts are equal if they are the same after A-Z is put in lower case. Returns doc_id, keep_id
    (the largest doc_id of the group), group_size, kept and digest. Rows without doc_id stay only
    if no row of the group has one; of rows that repeat a doc_id and a text, all are kept.
    """
    state = state or work_folder(spark, "exact_dedup")
    docs = spark.read.parquet(path)
    update_state(spark, path, docs.select("doc_id", "text").schema, state, digest)
    text = normalised(F.col("text"))
    entries = current_entries(spark, state)
    found = docs.select("doc_id", digest(text).alias("digest")).join(entries.drop("place"), "digest")
    hits = entries.filter("group_size > 1")
    located = docs.select(text.alias("text"), digest(text).alias("digest"), F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))
    located = _with_likely_hit(located, hits).join(hits.select("digest", "place"), "digest")
    stored = located.filter(F.col("at") == F.col("place")).select("digest", F.col("text").alias("stored"))
    differ = located.join(stored, "digest").filter(F.col("text") != F.col("stored")).select("digest").distinct()
    if not differ.isEmpty():
        same = Window.partitionBy("digest", "_text")
        again = docs.select("doc_id", digest(text).alias("digest"), text.alias("_text")).join(differ, "digest", "left_semi")
        again = again.select("doc_id", "digest", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"))
        found = found.join(differ, "digest", "left_anti").unionByName(again)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
