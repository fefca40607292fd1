"""Batch jobs over a folder of stored tables.

Each ``run_*`` function takes a SparkSession and the folder holding the table
files, reads the tables it needs with their declared schemas, and returns the
job's result as a DataFrame.  Jobs that change tables also publish new
versions under the session's output folder (see ``assetflow.config``).

Where a job's result can be stated in plain SQL, the SQL sits next to the
job as a ``*_SQL`` constant; the test suite runs it in DuckDB over the same
files and compares.
"""
