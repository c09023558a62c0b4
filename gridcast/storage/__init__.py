"""Parquet tables with atomic appends, upserts and overwrites."""
