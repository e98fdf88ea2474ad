"""Transitive lineage at the run, version and model level."""
