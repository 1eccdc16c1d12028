"""Each job with expected SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

import camflow.plans as plans
from camflow.plans.sql import jobs_with_sql, expected_sql
from tests import compare


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("tables_dir", _dirs())
@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_expected_sql(spark, job, tables_dir):
    df = getattr(plans, job)(spark, tables_dir)
    cols = df.columns
    got = compare.spark_rows(df, cols)
    want = compare.duck_rows(compare.duck(tables_dir), expected_sql(job), cols)
    assert got == want, compare.diff(got, want)
