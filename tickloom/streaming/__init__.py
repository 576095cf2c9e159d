"""Structured Streaming jobs that keep the event lake, tables and live reports up to date."""
