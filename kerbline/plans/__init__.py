"""Predefined queries. Each takes a SparkSession and a feed directory, and returns a DataFrame.

Queries that run a job create a new warehouse in the shared checkpoint directory and return the
job's output. Each module has a `_sql` counterpart with equivalent DuckDB SQL, which the tests use
as the reference implementation.
"""

from datetime import datetime

# Default as-of timestamp, which queries use as the current time.
REPORT_TIME = datetime(2026, 3, 4, 18)
