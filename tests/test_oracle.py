"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from quarry.plans import resale_jobs
from quarry.plans.resale_sql import ORACLE_SQL
from tests.compare import assert_same, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    df = getattr(resale_jobs, name)(spark, source)
    assert_same(df, duck(source), ORACLE_SQL[name])
