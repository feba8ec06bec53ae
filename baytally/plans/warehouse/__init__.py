"""Queries that run against a stored warehouse."""
