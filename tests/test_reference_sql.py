"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from wellspring.plans import jobs
from wellspring.plans.reference_sql import reference_sql

SQL = reference_sql()
ORDERED = {"area_table_preview"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job = getattr(jobs, f"{name}_job")
    problems = diff(job(spark, folder), con, SQL[name], ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
