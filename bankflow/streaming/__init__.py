"""Incremental Structured Streaming jobs. Each runs on demand or on a schedule and resumes from its checkpoint."""
