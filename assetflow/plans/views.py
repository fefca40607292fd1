"""SQL access: the stored tables and the two joined views as temporary views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from assetflow.operators.views import active_jobs, device_status
from assetflow.plans.common import load
from assetflow.sources.tables import register_views

BASE_TABLES = (
    "jobs", "devices", "scans", "job_devices", "maintenance_log", "device_rates", "settings", "accounts",
)


def register_rental_views(spark: SparkSession, base: str, as_of) -> list[str]:
    """Register the base tables plus ``active_jobs`` and ``device_status`` (as of ``as_of``) for ``spark.sql``."""
    tables = dict(zip(BASE_TABLES, load(spark, base, *BASE_TABLES)))
    register_views(tables)
    register_views(
        {
            "active_jobs": active_jobs(tables["jobs"], tables["job_devices"], tables["devices"]),
            "device_status": device_status(tables["devices"], tables["job_devices"], tables["jobs"], tables["scans"], as_of),
        }
    )
    return [*BASE_TABLES, "active_jobs", "device_status"]
