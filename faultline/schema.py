"""Column names, declared schemas and the fault catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "engine_id"
ORDER = "cycle"
RECEIVED = "received_at"
MEASURED = "measured_at"

SETTINGS = [f"op_setting_{i}" for i in range(1, 4)]
SENSORS = [f"sensor_{i}" for i in range(1, 22)]
FEATURES = SETTINGS + SENSORS
TELEMETRY_COLUMNS = [ENTITY, ORDER] + FEATURES
FEED_COLUMNS = TELEMETRY_COLUMNS + [MEASURED, RECEIVED]
LABEL_COLUMNS = ["anomaly_score", "fault_label", "fault_type", "fault_target"]
LABELLED_COLUMNS = TELEMETRY_COLUMNS + LABEL_COLUMNS
TAGGED_COLUMNS = TELEMETRY_COLUMNS + ["fault_label", "fault_type", "fault_target"]

HEALTHY_LABEL = 0

# The six classes of the labelled dataset: label, class name and affected sensors.
FAULT_CATALOG = [
    (0, "healthy", []),
    (1, "gradual_drift", ["sensor_2", "sensor_7"]),
    (2, "bias_shift", ["sensor_4", "sensor_8"]),
    (3, "noise_increase", ["sensor_3"]),
    (4, "spike", ["sensor_9"]),
    (5, "coupled_fault", ["sensor_11", "sensor_12"]),
]


def target_text(sensors: list[str]) -> str:
    """The stored form of a target list: names joined by '|', or 'none' when empty."""
    return "|".join(sensors) if sensors else "none"


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


TELEMETRY_SCHEMA = T.StructType(
    _fields([ENTITY, ORDER], T.LongType()) + _fields(FEATURES, T.DoubleType())
)

FEED_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields + _fields([MEASURED, RECEIVED], T.TimestampType())
)

LABELLED_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields
    + [
        T.StructField("anomaly_score", T.DoubleType(), True),
        T.StructField("fault_label", T.IntegerType(), True),
        T.StructField("fault_type", T.StringType(), True),
        T.StructField("fault_target", T.StringType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("fault_label", T.IntegerType(), False),
        T.StructField("fault_type", T.StringType(), False),
        T.StructField("fault_target", T.StringType(), False),
        T.StructField("target_sensors", T.ArrayType(T.StringType()), False),
    ]
)


def default_catalog(spark):
    """The built-in fault catalogue as a DataFrame with the catalogue table's schema."""
    rows = [(lab, name, target_text(t), t) for lab, name, t in FAULT_CATALOG]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def sql_type_name(dtype: T.DataType) -> str:
    """Spark SQL's upper-case name of a type, e.g. BIGINT, DOUBLE, INT, STRING."""
    return dtype.simpleString().upper()
