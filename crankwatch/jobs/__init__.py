"""Batch jobs.

Each job takes DataFrames and an output directory, writes named outputs there, and returns its main result.
Jobs are idempotent: a rerun overwrites or updates the job's own outputs without creating duplicates.
"""
