"""Each job that has reference SQL beside it returns the same rows as that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

import casepulse.plans
from casepulse.plans.reference_sql import load_all
from casepulse.testing import diff_rows, duckdb_result


def job(name):
    for mod in pkgutil.iter_modules(casepulse.plans.__path__):
        module = importlib.import_module(f"casepulse.plans.{mod.name}")
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(load_all()))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    actual = job(name)(spark, tables).toPandas()
    expected = duckdb_result(load_all()[name], tables)
    assert list(expected.columns) == list(actual.columns)
    extra, missing = diff_rows(actual, expected, list(actual.columns))
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
