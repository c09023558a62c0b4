"""Entry points that take ``(spark, data_dir)`` and run each job and report on a snapshot of Parquet tables.

The snapshot is read-only. Queries that write tables use a new warehouse under the shared
checkpoint directory. Most modules have a matching ``_sql`` module with equivalent DuckDB
queries, which the tests use as reference implementations.
"""

from datetime import datetime

# Snapshot timestamp, used as the default ``now`` in queries.
SNAPSHOT_TIME = datetime(2025, 1, 20, 6)
