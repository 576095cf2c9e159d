"""Readers and writers for the landing zone, feeds, event lake and date-partitioned tables."""
