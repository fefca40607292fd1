"""Declared schemas, value domains, defaults and length limits of the stored tables.

Timestamps carry no zone (``timestamp_ntz``); money is ``decimal(10,2)``; ids are
64-bit.  Parquet files do not enforce NOT NULL, so ``NOT_NULL`` lists the columns
that the constraint checks verify instead.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "jobs": (
        "id BIGINT, jobID STRING, kunde STRING, title STRING, description STRING, status STRING, "
        "startDate TIMESTAMP_NTZ, endDate TIMESTAMP_NTZ, device_count INT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "devices": (
        "id BIGINT, name STRING, type STRING, barcode STRING, status STRING, location STRING, "
        "last_scan TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "scans": (
        "id BIGINT, device_id BIGINT, job_id BIGINT, barcode STRING, scanned_by STRING, "
        "scan_timestamp TIMESTAMP_NTZ, location STRING, notes STRING"
    ),
    "job_devices": (
        "id BIGINT, job_id BIGINT, device_id BIGINT, assigned_at TIMESTAMP_NTZ, "
        "returned_at TIMESTAMP_NTZ, status STRING, notes STRING, custom_price DECIMAL(10,2)"
    ),
    "maintenance_log": (
        "id BIGINT, device_id BIGINT, maintenance_type STRING, description STRING, "
        "performed_by STRING, performed_at TIMESTAMP_NTZ, cost DECIMAL(10,2), status STRING, "
        "next_maintenance DATE"
    ),
    "device_rates": "device_id BIGINT, itemcostperday DECIMAL(10,2)",
    "settings": (
        "id BIGINT, setting_key STRING, setting_value STRING, description STRING, "
        "updated_at TIMESTAMP_NTZ, updated_by STRING"
    ),
    "accounts": (
        "User STRING, Host STRING, Super_priv STRING, Select_priv STRING, Insert_priv STRING, "
        "Update_priv STRING, Delete_priv STRING"
    ),
    "audit_log": (
        "table_name STRING, record_id BIGINT, action STRING, old_values STRING, new_values STRING, "
        "changed_by STRING, changed_at TIMESTAMP_NTZ"
    ),
    "scan_requests": "seq BIGINT, ts TIMESTAMP_NTZ, body STRING",
    "change_requests": (
        "seq BIGINT, ts TIMESTAMP_NTZ, entity STRING, op STRING, target_id BIGINT, body STRING"
    ),
    "assign_commands": (
        "seq BIGINT, ts TIMESTAMP_NTZ, action STRING, job_id BIGINT, device_id BIGINT, "
        "actor STRING, custom_price DECIMAL(10,2)"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]


# Value domains of the enumerated columns (the first value is the default on insert).
JOB_STATUSES = ("pending", "active", "completed", "cancelled")
DEVICE_STATUSES = ("available", "in_use", "maintenance", "retired")
ASSIGNMENT_STATUSES = ("assigned", "returned", "missing")
MAINTENANCE_TYPES = ("repair", "service", "inspection", "calibration")
MAINTENANCE_STATUSES = ("scheduled", "in_progress", "completed", "cancelled")

# Defaults for keys absent from create requests.
JOB_DEFAULTS = {"kunde": "", "description": "", "status": "pending", "device_count": 0}
DEVICE_DEFAULTS = {"type": "equipment", "status": "available", "location": ""}
SCAN_DEFAULTS = {"location": "", "notes": ""}

# Character limits of the VARCHAR columns; TEXT columns have none.
LENGTH_LIMITS = {
    "jobs": {"jobID": 50, "kunde": 255, "title": 255},
    "devices": {"type": 100, "name": 255, "barcode": 255, "location": 255},
    "scans": {"scanned_by": 255, "location": 255},
    "maintenance_log": {"performed_by": 255},
    "settings": {"setting_key": 100, "updated_by": 255},
}

NOT_NULL = {
    "jobs": ("jobID", "kunde", "title"),
    "devices": ("name", "barcode"),
    "scans": ("barcode",),
    "job_devices": ("job_id", "device_id"),
    "maintenance_log": ("maintenance_type", "description", "performed_by"),
    "settings": ("setting_key",),
}

ENUMS = {
    ("jobs", "status"): (JOB_STATUSES, True),
    ("devices", "status"): (DEVICE_STATUSES, True),
    ("job_devices", "status"): (ASSIGNMENT_STATUSES, True),
    ("maintenance_log", "maintenance_type"): (MAINTENANCE_TYPES, False),
    ("maintenance_log", "status"): (MAINTENANCE_STATUSES, True),
}
"""(table, column) -> (allowed values, whether NULL is allowed)."""

# Application settings seeded on first start, in the order they are listed.
DEFAULT_SETTINGS = (
    ("app_name", "Asset Desk"),
    ("company_name", "Example Rental"),
    ("default_job_status", "pending"),
    ("default_device_status", "available"),
    ("session_timeout", "8"),
    ("max_scan_history", "1000"),
    ("locale", "de-DE"),
)
