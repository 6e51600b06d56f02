"""Data sources (files, JSON messages and databases) and shared scratch storage."""
