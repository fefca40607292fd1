"""Shipping Python code to executors.

Grouped-map and stateful operators run Python on executors.  Registering their
module for by-value pickling sends the function code with each task, so the
executors need only pandas and pyarrow, not an installed copy of this package.
Code that spans several modules is better served by shipping the whole package.
"""

from __future__ import annotations

import sys
import tempfile
import zipfile
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, once per Spark application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).parents[1]
    archive = f"{tempfile.mkdtemp(prefix='assetflow-package-')}/{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
