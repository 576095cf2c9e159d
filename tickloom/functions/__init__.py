"""Column expressions for timestamps and prices."""
