"""Detect and fix data quality issues: invalid documents, duplicates, gaps and stale feeds."""
