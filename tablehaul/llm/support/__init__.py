"""Shared utilities for training-data operators: array helpers, scratch tables, skew-safe joins and graph components."""
