"""Enrichment steps that prepare raw dispatch movements for booking."""
