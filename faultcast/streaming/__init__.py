"""Structured Streaming jobs. Each ``start_...`` takes a stream and a folder, and resumes from its checkpoint."""
