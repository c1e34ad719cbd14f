"""Data sources and sinks: APIs, the landing folder, stored tables and CSV files."""
