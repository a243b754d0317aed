"""Ready-to-run jobs: each reads a ledger folder and returns one result table.

Every job is a function of ``(spark, base)`` where ``base`` is the folder holding the
ledger tables as ``<name>.parquet``.  Parameters that a deployment would set (the
reference time of a sweep, thresholds, the object-store bucket) are keyword
arguments with the defaults of the standard profile.  Where a job's result can be
stated in plain SQL, the SQL sits beside it as a constant; the test suite runs it
with DuckDB over the same files and compares.
"""
