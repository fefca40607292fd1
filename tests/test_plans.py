"""Plan shape of the listing, metric, report, check, scan and export jobs: no Python evaluation, no unbounded single-task exchange."""

from __future__ import annotations

import importlib
import pkgutil
import re

import pytest

import assetflow.plans
from assetflow.plans.views import register_rental_views

CHECKED_MODULES = ("listings", "metrics", "reports", "constraints", "scans", "exports")
# A single-partition exchange is fine only above an operator that already bounds its input.
BOUNDED_BELOW = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit", "TakeOrderedAndProject", "GlobalLimit", "LocalLimit", "CollectLimit")


def _runners():
    found = []
    for info in pkgutil.iter_modules(assetflow.plans.__path__):
        if info.name not in CHECKED_MODULES:
            continue
        module = importlib.import_module(f"assetflow.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.startswith("run_") and attr != "run_report_publish":
                found.append(pytest.param(getattr(module, attr), id=attr[4:]))
    return found


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", _runners())
def test_plan_stays_in_the_jvm_and_parallel(spark, data_dir, runner):
    plan = _plan(runner(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = next((l for l in lines[i + 1:] if re.search(r"[A-Za-z]", l)), "")
            assert any(op in below for op in BOUNDED_BELOW), f"{line.strip()} above {below.strip()}"


def test_views_answer_sql(spark, data_dir):
    names = register_rental_views(spark, f"{data_dir}/sf0.001", "2024-06-30 12:00:00")
    assert {"active_jobs", "device_status"} <= set(names)
    assert spark.sql("SELECT count(*) FROM active_jobs").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM device_status").first()[0] >= spark.sql("SELECT count(*) FROM devices").first()[0]
