"""Governance reports and audits for registry owners."""
