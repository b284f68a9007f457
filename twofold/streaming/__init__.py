"""Structured Streaming jobs keeping counts, classes and the model current."""
