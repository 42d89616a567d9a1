"""Sinks for file outputs, the date-partitioned data lake, and tables with partition-level updates."""
