"""Idempotent batch jobs that combine operators with warehouse writes."""
