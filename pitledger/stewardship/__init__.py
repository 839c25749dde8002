"""Worklists and data quality checks that help data stewards resolve quarantined movements."""
