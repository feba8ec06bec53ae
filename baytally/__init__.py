"""Spark pipelines that build revenue reports, audits and reconciliations from car-park payment feeds."""

__version__ = "0.1.0"
