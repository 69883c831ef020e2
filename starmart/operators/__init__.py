"""Reusable DataFrame operators for versioned, skewed record data."""
