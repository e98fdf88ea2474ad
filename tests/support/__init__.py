"""Shared test data, comparison helpers and pure-Python reference implementations."""
