"""Column expressions, rule tables and small numeric helpers."""
