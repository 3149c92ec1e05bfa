import numpy as np
import pytest
from faultline.operators.scaling import Scaler, fit_scaler


def test_population_scale(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "a double")
    r = fit_scaler(df, ["a"]).collect()[0]
    assert r["mean"] == 4 and r["scale"] == pytest.approx(3.535534, abs=1e-6)


def test_constant_feature_scale_is_one(spark):
    fit = spark.createDataFrame([(5.0,), (5.0,)], "a double")
    scaler = Scaler.fit(fit, ["a"])
    apply = spark.createDataFrame([(5.0,), (7.0,)], "a double")
    assert [r.a for r in scaler.transform(apply).collect()] == [0.0, 2.0]


def frame(spark, xs):
    rows = [(i, 1, *map(float, x)) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "engine_id long, cycle long, a double, b double")
