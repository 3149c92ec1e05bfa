"""Named corpus jobs over a folder of tables.

Each job takes a Spark session and the folder that holds ``documents``, ``labels`` and
``benchmark`` as ``<folder>/<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    decontamination,
    exact_dedup,
    language_models,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    sharding,
    token_files,
    toxicity,
)
from faultline.llm.labelled import held_out, labelled_sample
from faultline.llm.tokenizing import default_tokenizer_file
from faultline.session import reliable_checkpoint, work_folder

SHARDS = 16
#: Most labelled documents of either class that a model is fitted to.
SAMPLE = 6_000
#: Toxicity from which a document is rejected.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; return each one's range of ids and checksum."""
    path = work_folder(spark, "token_files")
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        tokenizer = file.read()
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.token_ranges(spark, path)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the sources by weight takes from each document."""
    docs = _table(spark, folder, "documents")
    sizes = reliable_checkpoint(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix(sizes)
    taken = (F.col("copies") * F.col("size")).cast("bigint").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard, its slot there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = reliable_checkpoint(sharding.with_shard(docs, [1.0] * SHARDS))
    grown = sharding.shard_of([F.col("doc_id")], [1.0] * (SHARDS + 1)).alias("grown_shard")
    slots = sharding.with_slot(rows, ("doc_id", "text_crc32"))
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a checksum of the main kinds, all spans."""
    main = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    only = lambda *kinds: F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    base = only(*main)
    counts = [F.size(only(kind)).cast("bigint").alias(f"n_{kind}") for kind in main]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.joined(base), 256).alias("base_sha256"), personal_data.joined(F.col("personal_data")).alias("spans")
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    found = exact_dedup.deduplicate(spark, f"{folder.rstrip('/')}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    sample = labelled_sample(docs, _table(spark, folder, "labels"), "quality", 3, 1, SAMPLE)
    scored = quality.score(docs, quality.fit_on(sample))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model of toxic passages, learned from labels outside the held-out quarter."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.fit_on(labelled_sample(docs, labels, "toxic", 4, 2, SAMPLE // 3))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the toxic passages of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        "toxic_spans",
    )


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, up to a fifth of its words changed, and where."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How near each document is to those labelled as good, by cross-entropy difference."""
    good = _table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return language_models.score(_table(spark, folder, "documents"), good)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 token ids, with checksums."""
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        pieces = packing.pack(_table(spark, folder, "documents"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
