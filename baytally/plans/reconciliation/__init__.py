"""Queries that reconcile payments with the funds received."""
