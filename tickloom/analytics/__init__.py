"""Market reports over the stored trades and quotes."""
