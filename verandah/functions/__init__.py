"""Column expressions: text, dates, keys, JSON and geography."""
