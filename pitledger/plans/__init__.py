"""Batch jobs that publish tables: landing, merging, enriching and releasing."""
