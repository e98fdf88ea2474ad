"""Extraction pipeline that turns a registry export into one wide report row per model version."""
