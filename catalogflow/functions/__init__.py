"""Column expressions for text, numbers, months, conflict markers, fetch classification and embedded formats."""
