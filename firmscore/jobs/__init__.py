"""Batch jobs that read the company tables and refresh stored results."""
