"""Synthetic tables and shared test helpers."""
