"""Ingest data from the registry service and its artifact store into validated tables."""
