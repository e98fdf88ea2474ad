"""Readers for registry exports, raw service responses and artifact folders, and result writers."""
