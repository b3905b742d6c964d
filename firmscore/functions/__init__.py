"""Column expressions that parse, normalise and encode individual values."""
