"""Queries that audit payments against tariffs, discount schemes, payment routes and VAT rules."""
