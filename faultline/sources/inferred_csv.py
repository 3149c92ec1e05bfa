"""Header CSV exports without a declared schema: each column's type follows from all its values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.csv_export import headers, split_fields
from faultline.sources.tokens import DOUBLE_PATTERN, INTEGER_PATTERN, NAN_PATTERN


class CsvError(ValueError):
    """Exports whose headers and records don't fit together."""


def check_shape(lines: DataFrame) -> None:
    """Raise if a file has no line 1, a header repeats a name or a record has another number of fields."""
    head = headers(lines).select("file_name", F.size("header").alias("width"), (F.size(F.array_distinct("header")) < F.size("header")).alias("twice"))
    widths = lines.groupBy("file_name", F.size(split_fields(F.col("line"))).alias("fields")).agg(F.min("line_no").alias("line_no"))
    joined = widths.join(head, "file_name", "left")
    wrong = F.when(F.col("width").isNull(), "no header").when(F.col("twice"), "a name twice in the header")
    wrong = wrong.when(F.col("fields") != F.col("width"), "another number of fields than the header")
    found = joined.select("file_name", "line_no", wrong.alias("problem")).where("problem is not null").limit(5).collect()
    if found:
        raise CsvError("; ".join(f"{r['file_name']}, line {r['line_no']}: {r['problem']}" for r in found))


def load_inferred(lines: DataFrame, path: str) -> DataFrame:
    """Write the records as a table with inferred types; return one row per column.

    ``lines`` has file_name, line_no and line. Fields belong to columns by header name; a column
    that a file lacks is null there, and so are empty fields. A column is BIGINT if all its
    non-empty fields are whole numbers of 64 bits, else DOUBLE if all are numbers or NaN, else
    STRING; without any it is DOUBLE. Returns column, type, non_missing, least and greatest.
    """
    check_shape(lines)
    head = headers(lines)
    records = lines.where("line_no > 1").select("file_name", split_fields(F.col("line")).alias("fields")).join(head, "file_name")
    cells = records.select(F.inline(F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("field")))).where("field != ''")
    field = F.col("field")
    whole = F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint")).isNotNull()
    number = F.when(field.rlike(DOUBLE_PATTERN), field.try_cast("double"))
    empty = field.rlike(NAN_PATTERN)
    found = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("filled"),
        F.every(whole).alias("whole"),
        F.every(number.isNotNull() | empty).alias("numbers"),
        F.count(number).alias("present"),
        F.min(number).alias("least"),
        F.max(number).alias("greatest"),
    )
    names = head.select(F.explode("header").alias("column")).distinct()
    kind = F.when(F.col("whole"), "BIGINT").when(F.coalesce("numbers", F.lit(True)), "DOUBLE").otherwise("STRING")
    text = F.col("type") == "STRING"
    report = names.join(found, "column", "left").withColumn("type", kind).select(
        "column",
        "type",
        F.coalesce(F.when(text, F.col("filled")).otherwise(F.col("present")), F.lit(0)).cast("bigint").alias("non_missing"),
        F.when(~text, F.col("least")).alias("least"),
        F.when(~text, F.col("greatest")).alias("greatest"),
    )
    # One row per column name, so the report is as small as a header.
    rows = report.orderBy("column").collect()
    by_name = records.select(F.map_from_arrays("header", "fields").alias("record"))
    value = lambda name: F.nullif(F.try_element_at("record", F.lit(name)), F.lit(""))
    by_name.select(*[value(r["column"]).cast(r["type"]).alias(r["column"]) for r in rows]).write.mode("overwrite").parquet(path)
    return lines.sparkSession.createDataFrame(rows, report.schema)
