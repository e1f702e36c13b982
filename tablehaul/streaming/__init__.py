"""Streaming loads. Each starts a query that resumes from its checkpoint without data loss or duplicates."""
