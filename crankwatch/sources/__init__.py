"""Readers for fleet tables, uploaded CSV files, S3 event notifications and folder listings."""
