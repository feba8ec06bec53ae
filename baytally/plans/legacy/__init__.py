"""Cleansing, reports and audits for the legacy feed schemas."""
