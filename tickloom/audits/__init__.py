"""Data quality reports for exchange files, record versions and feeds."""
