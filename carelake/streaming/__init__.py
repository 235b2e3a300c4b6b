"""Structured Streaming jobs. Each runs continuously or processes a backlog, and resumes from its checkpoint."""
