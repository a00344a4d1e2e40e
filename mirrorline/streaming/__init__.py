"""Structured Streaming replication over change-log streams."""
