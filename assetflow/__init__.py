"""assetflow: Spark-native analytics and table maintenance for equipment rental data.

The library works on five kinds of tables: customer jobs, device inventory,
barcode scans, job-device assignments and the raw request logs that change
them.  Every operator is a plain function from DataFrames to DataFrames built
from Spark's DataFrame API, so Catalyst plans, prunes and pushes filters down
exactly as it would for hand-written SQL.

Packages:

* ``assetflow.functions`` - column expressions shared by the operators
  (loose text comparison, time ranges, JSON request fields, ranking helpers).
* ``assetflow.sources`` - typed table reads, request parsing and sinks
  (partitioned tables, JSON lines, CSV, versioned snapshots).
* ``assetflow.operators`` - listings, metrics, views, constraint checks,
  table changes, scan handling, assignments and pricing.
* ``assetflow.plans`` - batch jobs that wire operators to stored tables:
  reports, ingest jobs and the per-query entry points.
* ``assetflow.streaming`` - Structured Streaming versions of scan ingest,
  scan counts, last-scan tracking and assignment tracking.
"""

__version__ = "0.1.0"
