"""Structured Streaming versions of the reports, for a log that keeps arriving."""
