"""Prediction, recommendation and clustering based on registry data."""
