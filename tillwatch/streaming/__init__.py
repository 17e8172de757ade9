"""Structured Streaming versions of invoice assembly and the monitoring job."""
