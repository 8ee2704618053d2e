"""Readers and writers for samples, result sets, models, counters and the published alert text."""
