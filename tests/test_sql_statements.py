"""Every job with a reference SQL query must return exactly the rows that the query returns in DuckDB."""

import importlib
import pkgutil

import pytest

import catalogflow
from tests.support.compare import assert_matches_sql


def jobs_with_sql():
    for module in pkgutil.walk_packages(catalogflow.__path__, "catalogflow."):
        if module.name.endswith("_sql"):
            jobs = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(importlib.import_module(module.name)).items():
                job = jobs.get(name.lower())
                if (
                    name.isupper()
                    and getattr(job, "__module__", None) == jobs["__name__"]
                ):
                    yield pytest.param(job, sql, id=job.__name__)


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
