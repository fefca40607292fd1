"""Default parameters of the bundled job definitions.

The scheduled reports run for a fixed reporting period of the sample data:
a 30-day range ending 2024-06-30, an ``as_of`` moment of 2024-06-30 12:00:00
and one sample day.  Every job accepts its own values instead.
"""

AS_OF = "2024-06-30 12:00:00"
REPORT_START = "2024-05-31"
REPORT_END = "2024-06-30"
REPORT_DAY = "2024-06-14"
TRAILING_DAYS = 7
STALE_DAYS = 30
TOP_N = 10
SEARCH_TERM = "  funk "
SEARCH_LIMIT = 20
JOB_PAGE = {"status": "active", "limit": 20, "offset": 10}
DEVICE_PAGE = {"type": "audio", "status": "available", "limit": 20, "offset": 0}
SCAN_PAGE = {"limit": 50, "offset": 1000}
JOB_FILTER = {"search": "gala", "status": "completed", "date_from": "2024-01-01", "date_to": "2024-06-30"}
SHORTLIST_N = 5
SCAN_HISTORY_KEEP = 1000
AUDIT_BY = "etl"
AUDIT_AT = "2024-07-01 00:00:00"
STREAM_LATENESS = "11 days"
REVENUE_FILTER = {"status": "active"}
BACKLOG_DAYS = 14
PROFIT_PERIOD = ("2024-01-01", "2024-06-30")
DEMAND_MONTH = ("2024-06-01", "2024-06-30")
INVOICE_MONTH = ("2024-06-01", "2024-06-30")
PLAN_FROM = "2024-07-01"
FORECAST_DAYS = ("2024-07-01", "2024-07-30")
STREAM_FILES_PER_BATCH = 100
