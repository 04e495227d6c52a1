"""Column expressions for parsing and normalising export cells."""
