"""Every job with reference SQL returns the same rows as that SQL run in DuckDB over the same files."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import assetflow.plans
from tests.compare import duck, rows_of_duck, rows_of_spark


def _cases():
    found = []
    for info in pkgutil.iter_modules(assetflow.plans.__path__):
        module = importlib.import_module(f"assetflow.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                runner = getattr(module, "run_" + attr[: -len("_SQL")].lower(), None)
                if runner is not None:
                    found.append(pytest.param(runner, getattr(module, attr), id=attr[:-4].lower()))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", _cases())
def test_matches_reference_sql(spark, data_dir, scale, runner, sql):
    base = f"{data_dir}/{scale}"
    got = runner(spark, base)
    want = rows_of_duck(duck(base), sql)
    have = rows_of_spark(got)
    assert len(have) == len(want)
    assert have == want
