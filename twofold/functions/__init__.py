"""Column expressions: script filters, field parsing, contexts, number text."""
