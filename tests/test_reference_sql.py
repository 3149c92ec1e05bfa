"""Every job with reference SQL returns the same rows as the SQL, on two data folders."""

import pytest

from faultline.plans import jobs
from faultline.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, run_sql, spark_pandas

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    job = getattr(jobs, f"{name}_job")
    got = spark_pandas(job(spark, path))
    want = run_sql(path, SQL[name])
    assert_same(got, want, list(got.columns))
