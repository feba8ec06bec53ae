"""Queries for per-provider and unified cleansed payments."""
