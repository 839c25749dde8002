"""Production reports on flagged movements, resolved against current master data."""
