"""Queries on site usage over time."""
