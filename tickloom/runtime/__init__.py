"""Runtime utilities for jobs: shared scratch storage, status tracking and concurrency."""
