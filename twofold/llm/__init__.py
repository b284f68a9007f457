"""Preparing training text for language models: filters, dedup, mixing, tokenizing."""
