"""A small hand-made rental data set whose answers are worked out by hand.

All rows are made up for the tests.  as_of is 2024-01-30 12:00:00 and the
report range 2024-01-01 to 2024-01-30.
"""

from __future__ import annotations

import datetime as dt

from assetflow.schemas import schema_of

T = dt.datetime


def edge_tables(spark):
    jobs = [
        (1, "JOB20240105001", "Müller AG", "Gala", None, "active", T(2024, 1, 5, 16), T(2024, 1, 6, 2), 2, T(2024, 1, 5, 9), None),
        (2, "JOB20240123001", "MULLER AG", "Fair", None, "active", T(2024, 1, 25, 8), T(2024, 1, 28, 20), 1, T(2024, 1, 23, 11, 59, 59), None),
        (3, "JOB20240123002", "Nord KG", "Talk", None, "active", None, None, 2, T(2024, 1, 23, 12), None),
        (4, "X-4", "", "Party", None, "completed", T(2024, 1, 10, 10), T(2024, 1, 9, 10), 8, T(2024, 1, 30), None),
        (5, "JOB20240130002", "Nord KG", "Show", None, "pending", T(2024, 2, 1, 9), T(2024, 2, 1, 18), 0, T(2024, 1, 30, 10), None),
    ]
    devices = [
        (1, "Mixer", "audio", "AUD1", "in_use", "Hall A", None, None, None),
        (2, "Panel", "lighting", "LED1", "in_use", "Hall A", None, None, None),
        (3, "Mixer", "audio", "AUD2", "maintenance", "Büro", None, None, None),
        (4, "Beamer", "video", "VID1", "available", "", None, None, None),
    ]
    scans = [
        (1, 1, 1, "AUD1", None, T(2024, 1, 23, 11, 59, 59), None, None),
        (2, 1, None, "aud1", None, T(2024, 1, 23, 12), None, None),
        (3, 2, 1, "LED1", None, T(2024, 1, 29, 8), None, None),
        (4, 1, 1, "AUD1", None, T(2024, 1, 30), None, None),
        (5, 1, 2, "AUD1", None, T(2024, 1, 30, 9), None, None),
        (6, None, None, "ZZZ", None, T(2024, 1, 30, 10), None, None),
        (6, None, None, "ZZZ", None, T(2024, 1, 30, 10), None, None),
    ]
    job_devices = [
        (1, 1, 1, None, None, "assigned", None, None),
        (2, 1, 2, None, None, "assigned", None, None),
        (3, 2, 1, None, None, "assigned", None, None),
        (4, 4, 4, None, None, "returned", None, None),
    ]
    return {
        "jobs": spark.createDataFrame(jobs, schema_of("jobs")),
        "devices": spark.createDataFrame(devices, schema_of("devices")),
        "scans": spark.createDataFrame(scans, schema_of("scans")),
        "job_devices": spark.createDataFrame(job_devices, schema_of("job_devices")),
    }
