"""Structured Streaming jobs.

Readings can arrive days late and be redelivered at any time, so any watermark would make these jobs inexact, and
state without a watermark would grow unbounded. The jobs therefore keep their state in tables partitioned by day.
A micro-batch touches only the days it has rows for, and every write is idempotent, so restarts are safe.
"""
