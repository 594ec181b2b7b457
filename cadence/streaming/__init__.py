"""Structured Streaming versions of the record-keeping jobs."""
