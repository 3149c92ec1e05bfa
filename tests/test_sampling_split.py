import pytest
from pyspark.sql import functions as F
from faultline.operators import split
from faultline.operators.series import with_position


def test_positions_with_gaps_and_blocks(spark):
    cycles = [1, 2, 5, 9, 70000, 70001, 200000]
    df = spark.createDataFrame([(None, c) for c in cycles] + [(3, 1)], "engine_id long, cycle long")
    got = {(r.engine_id, r.cycle): (r.position, r.n) for r in with_position(df, block=4).collect()}
    assert [got[(None, c)] for c in cycles] == [(i, 7) for i in range(7)]
    assert got[(3, 1)] == (0, 1)


def labelled(spark, engines):
    return spark.createDataFrame([(e, 1) for e in engines], "engine_id long, cycle long")


@pytest.mark.parametrize("e, test_size, train", [(260, 0.2, 208), (90, 0.3, 62), (10, 0.9, 0), (1, 0.2, 0)])
def test_split_sizes(spark, e, test_size, train):
    sides = split.group_split(labelled(spark, range(1, e + 1)), test_size)
    assert sides.where(F.col("split") == "train").count() == train
    assert sides.count() == e


def test_split_membership_and_null_engine(spark):
    sides = split.group_split(labelled(spark, range(1, 16)), 0.2)
    assert sorted(r.engine_id for r in sides.where(F.col("split") == "test").collect()) == [4, 10, 14]
    with_null = split.group_split(labelled(spark, [1, 2, None]), 0.2)
    assert with_null.count() == 3


def test_shuffle_positions_are_a_permutation(spark):
    s = split.shuffle_entities(labelled(spark, range(1, 501)), buckets=16)
    pos = sorted(r.position for r in s.collect())
    assert pos == list(range(1, 501))
    ordered = [r.engine_id for r in s.orderBy("position").collect()]
    brute = [r.engine_id for r in s.orderBy("draw", "engine_id").collect()]
    assert ordered == brute
