"""Tables stored between steps, and how often the steps shuffle their rows."""

import re

from pyspark.sql import functions as F
from faultline.operators.series import with_position
from faultline.session import stored


def test_stored_rows_are_a_compressed_table(spark):
    rows = spark.range(5000).select("id", F.lit(1.5).alias("same"), F.when(F.col("id") % 2 == 0, F.lit("x")).alias("text"))
    kept = stored(rows)
    assert kept.columns == rows.columns and kept.exceptAll(rows).isEmpty() and kept.count() == 5000
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())


def wide_shuffles(df, column):
    """Shuffles in the plan through which ``column`` goes."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    output = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Exchange" in plan
    return len([s for s in re.split(r"\n\n", output) if re.match(r"\(\d+\) Exchange", s.strip()) and f"{column}#" in s])
