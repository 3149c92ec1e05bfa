"""Landed files, inferred types, and the strict jobs' refusals, on small made-up lines."""

import math
import os

import pytest
from pyspark.sql import functions as F

from faultline.plans import jobs
from faultline.schema import FAULT_CATALOG, TELEMETRY_COLUMNS, target_text
from faultline.sources import inferred_csv, landing
from tests.test_sources_streaming import fresh, good_line


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def test_each_file_is_loaded_once_and_long_ones_in_pieces(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        target = fresh(spark, "landed")
        folder = fresh(spark, "landing dir").removeprefix("file:")
        os.makedirs(folder)
        landing.load_new_files(spark, folder, target)
        assert landing.loaded(spark, target).isEmpty()
        long = "".join(f"{good_line(1, i)}\n" if i % 10 else "\r\n" if i % 20 else "bad\n" for i in range(1, 801))
        put(folder, "north/a+b %41.txt", long)
        landing.load_new_files(spark, folder, target)
        put(folder, "south/b.txt", good_line(2, 1) + "\r\n" + good_line(2, 2))
        landing.load_new_files(spark, folder, target)
        landing.load_new_files(spark, folder, target)
        rows = landing.loaded(spark, target).collect()
        found = sorted((r.file_name, r.line_no, r.engine_id, r.cycle) for r in rows)
        assert found == [("north/a+b %41.txt", i, 1, i) for i in range(1, 801) if i % 10] + [("south/b.txt", 1, 2, 1), ("south/b.txt", 2, 2, 2)]
        bad = spark.read.parquet(f"{target}/quarantine").collect()
        assert sorted(r.line_no for r in bad) == list(range(20, 801, 20)) and {r.reason for r in bad} == {"bad_number"}
        lines = spark.read.option("lineSep", "\n").text(os.path.join(folder, "north"))
        assert lines.rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def csv(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1) if line is not None]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_types_follow_from_all_values(spark):
    files = {
        "a": ["whole,number,text,void,big\r", "1,2,x,,9223372036854775807", "-5,nan, y,,1\r"],
        "b": ["text,number,whole,extra", "7,1e3,+3,2.50", "NaN,-0.5,,", ",,,"],
        "c": ["big,only", "9223372036854775808,NaN"],
        "d": ["alone"],
    }
    path = fresh(spark, "inferred")
    report = {r.column: tuple(r)[1:] for r in inferred_csv.load_inferred(csv(spark, files), path).collect()}
    assert report == {
        "whole": ("BIGINT", 3, -5.0, 3.0),
        "number": ("DOUBLE", 3, -0.5, 1000.0),
        "text": ("STRING", 4, None, None),
        "void": ("DOUBLE", 0, None, None),
        "big": ("DOUBLE", 3, 1.0, 2.0**63),
        "extra": ("DOUBLE", 1, 2.5, 2.5),
        "only": ("DOUBLE", 0, None, None),
        "alone": ("DOUBLE", 0, None, None),
    }
    table = spark.read.parquet(path)
    assert table.schema["whole"].dataType.simpleString() == "bigint" and table.count() == 6
    assert sorted(r.text for r in table.where("text is not null").collect()) == [" y", "7", "NaN", "x"]
    assert math.isnan(table.where("only is not null").first().only)


@pytest.mark.parametrize("lines", [[None, "1,2"], ["a,a", "1,2"], ["a,b", "1,2,3"], ["a,b", "1,2", ""]])
def test_exports_that_do_not_fit_are_refused(spark, lines):
    with pytest.raises(inferred_csv.CsvError):
        inferred_csv.load_inferred(csv(spark, {"good": ["a,b", "1,2"], "bad": lines}), fresh(spark, "inferred"))


def test_conversion_is_all_or_nothing(spark):
    for lines, fits in (([good_line(1, 1), "", good_line(1, 2) + "\r", "3 4"], True), ([good_line(1, 1), "1 2 x"], False), ([good_line(1, 1) + " 9"], False)):
        folder, out = fresh(spark, "tables"), fresh(spark, "converted")
        rows = [("f", i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/raw_lines.parquet")
        spark.conf.set("faultline.output.dir", out)
        try:
            if fits:
                assert sorted((r.engine_id, r.cycle) for r in jobs.convert_raw_telemetry_job(spark, folder).collect()) == [(1, 1), (1, 2), (3, 4)]
            else:
                with pytest.raises(jobs.InputError):
                    jobs.convert_raw_telemetry_job(spark, folder)
                assert not os.path.exists(out.removeprefix("file:"))
        finally:
            spark.conf.unset("faultline.output.dir")


def readings(spark, engines=4, cycles=40):
    value = lambda k: (F.lit(10.0 + k) + F.rand(k)).alias(TELEMETRY_COLUMNS[k + 2])
    rows = spark.range(engines * cycles)
    return rows.select((F.col("id") % engines).alias("engine_id"), F.floor(F.col("id") / engines).alias("cycle"), *[value(k) for k in range(24)])


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(i, t, target_text(s), s) for i, t, s in FAULT_CATALOG], "fault_label int, fault_type string, fault_target string, target_sensors array<string>")
