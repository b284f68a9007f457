"""Whole jobs, each a function of a session and a folder of tables."""
