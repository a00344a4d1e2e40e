"""Column-level functions: positions, timestamps and type mapping."""
