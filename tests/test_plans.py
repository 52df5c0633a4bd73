"""Plan shape: pushed filters, pruned columns, no Python UDFs and no cross joins."""

import inspect
import os

import pytest

from nightwatt.plans import jobs


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


BATCH_JOBS = sorted(n for n, f in vars(jobs).items()
                    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_and_no_cross_join(spark, mid, name):
    plan = _plan(getattr(jobs, name)(spark, mid))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lighting_scope_and_columns_reach_the_scan(spark, mid):
    text = _plan(jobs.rental_mart(spark, mid))
    assert "StringStartsWith(equipment,zz)" in text
    assert "StringStartsWith(um_equipment_id,zz)" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("modified_at" in line for line in schemas)


def test_current_rate_aggregates_on_the_map_side(spark, mid):
    plan = _plan(jobs.current_rate(spark, mid))
    assert "partial_max" in plan


def test_one_month_mart_does_not_build_other_months(spark, mid):
    plan = _plan(jobs.street_mart(spark, mid, 5))
    assert "EqualTo(month_num,5)" in plan
    assert "explode([5])" in plan.replace(" ", "")


def test_exact_scope_pushes_a_single_prefix(spark, mid):
    from nightwatt.plans.model import MonthlyModel
    plan = _plan(MonthlyModel.from_sources(spark, mid, exact=True).rental_mart(2))
    assert "StringStartsWith(equipment,zz)" in plan
    assert "StringStartsWith(equipment,ZZ)" not in plan
