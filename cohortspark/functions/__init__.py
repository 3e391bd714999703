"""Column expressions shared by the operators: recodes, null-strict aggregates, joins and statistics."""
