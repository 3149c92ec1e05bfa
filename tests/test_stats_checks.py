import random

import numpy as np
import pytest


def labelled(spark, rows):
    return spark.createDataFrame(rows, "fault_label int, anomaly_score double")


def test_empty_inputs_give_empty_or_null_reports(spark):
    from faultline.operators.profile import box_stats, cohort_median, score_auc_by_fault
    from faultline.schema import default_catalog

    empty = spark.createDataFrame([], "engine_id long, fault_label int, anomaly_score double")
    assert score_auc_by_fault(empty).count() == 0
    assert box_stats(empty, default_catalog(spark)).count() == 0
    r = cohort_median(empty).first()
    assert r.healthy_median is None and r.faulty_median is None
