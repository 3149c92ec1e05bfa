"""A model that names the fault class of a reading from the reading and those before it.

Sensors are compared with healthy readings of the same operating regime. Faults show in how these
levels run lately: their mean, spread and extremes over the last RECENT rows, and how far the mean
has moved from that of the rows before. A random forest learns the classes from these numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.pieces import LENGTH, OWN, PIECE, in_pieces
from faultline.operators.regimes import RegimeModel, fit_regimes
from faultline.schema import ENTITY, ORDER, SENSORS

RECENT = 20
EARLIER = 120
KINDS = ("now", "mean", "spread", "high", "moved")
LABEL = "fault_label"


def _recent_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of rows that come sorted, a piece of a series after the other.

    ``__place`` is a row's place in its piece, so it tells how many of the rows before belong to it. Sums
    are built up row by row of the windows, for all rows of a batch at once.
    """
    last = np.zeros((EARLIER - 1, len(SENSORS)))
    for batch in batches:
        place = batch.column("__place").to_numpy()[:, None]
        new = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in SENSORS])
        levels = np.concatenate([last, new])
        last = levels[len(new) :]
        known = ~np.isnan(levels)
        levels = np.where(known, levels, 0.0)

        def back(k: int) -> tuple[np.ndarray, np.ndarray]:
            start = EARLIER - 1 - k
            has = known[start : start + len(new)] & (place >= k)
            return np.where(has, levels[start : start + len(new)], 0.0), has

        before, n_before = np.zeros(new.shape), np.zeros(new.shape)
        for k in range(EARLIER - 1, RECENT - 1, -1):
            value, has = back(k)
            before += value
            n_before += has
        total, n, centre, squares = (np.zeros(new.shape) for _ in range(4))
        high = np.full(new.shape, -np.inf)
        for k in range(RECENT - 1, -1, -1):
            value, has = back(k)
            total += value
            n += has
            away = np.where(has, value - centre, 0.0)
            step = away / np.maximum(n, 1)
            centre += step
            squares += away * (away - step)
            high = np.where(has, np.maximum(high, value), high)
        some = np.maximum(n, 1)
        moved = np.where((n > 0) & (n_before > 0), total / some - before / np.maximum(n_before, 1), 0.0)
        found = [back(0)[0], total / some, np.sqrt(squares / some), np.where(n > 0, high, 0.0), moved]
        columns = [pa.array(values[:, i]) for i in range(len(SENSORS)) for values in found]
        kept = [c for c in batch.schema.names if c not in ("__place", *SENSORS)]
        names = [*kept, *(f"{c}_{kind}" for c in SENSORS for kind in KINDS)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names)


def series_features(df: DataFrame, regimes: RegimeModel, keys=(LABEL, ENTITY)) -> tuple[DataFrame, list[str]]:
    """The rows' keys and features, and the features' names. Missing cells add nothing; what they
    leave unknown is 0, the healthy level."""
    keys = list(keys)
    levels = regimes.transform(df.select(*keys, ORDER, *[c for c in df.columns if c not in (*keys, ORDER)]))
    rows = in_pieces(levels.select(*keys, ORDER, *SENSORS), keys, EARLIER)
    first = F.greatest(F.col(PIECE) * LENGTH - EARLIER, F.lit(0))
    rows = rows.withColumn("__place", F.col("position") - first).repartition(*keys, PIECE).sortWithinPartitions(*keys, PIECE, "position")
    names = [f"{c}_{kind}" for c in SENSORS for kind in KINDS]
    kept = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in (*keys, ORDER, OWN)])
    schema = T.StructType([*kept, *(T.StructField(name, T.DoubleType()) for name in names)])
    return rows.select(*kept.names, "__place", *SENSORS).mapInArrow(_recent_levels, schema).where(OWN).drop(OWN), names


def fit_classifier(train: DataFrame, trees: int = 60, depth: int = 10, seed: int = 42) -> tuple[RegimeModel, PipelineModel]:
    """Learn regimes from the healthy rows of ``train`` and classes from all of its rows."""
    regimes = fit_regimes(train.where(F.col(LABEL) == 0))
    features, names = series_features(train, regimes)
    # The forest would work out all features once more to count the classes.
    classes = 1 + (train.agg(F.max(LABEL)).first()[0] or 0)
    features = features.withMetadata(LABEL, {"ml_attr": {"type": "nominal", "num_vals": classes}})
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", predictionCol="predicted", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.7, seed=seed
    )
    return regimes, Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(features)


def classify(rows: DataFrame, regimes: RegimeModel, model: PipelineModel) -> DataFrame:
    """engine_id, cycle, fault_label and predicted_label of every row."""
    features, _ = series_features(rows, regimes)
    predicted = F.col("predicted").cast("int").alias("predicted_label")
    return model.transform(features).select(ENTITY, ORDER, LABEL, predicted)


def save(spark: SparkSession, regimes: RegimeModel, model: PipelineModel, path: str) -> None:
    regimes.save(spark, f"{path}/regimes")
    model.write().overwrite().save(f"{path}/forest")


def load(spark: SparkSession, path: str) -> tuple[RegimeModel, PipelineModel]:
    return RegimeModel.load(spark, f"{path}/regimes"), PipelineModel.load(f"{path}/forest")
