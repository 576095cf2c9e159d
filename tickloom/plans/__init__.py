"""Daily batch jobs: ingestion, end-of-day load and quote enrichment."""
