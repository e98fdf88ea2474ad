"""Model lineage and impact analysis for changes to upstream code or data."""
