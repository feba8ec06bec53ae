"""Data sources and sinks: feed definitions, CSV deliveries, Parquet inputs and stored tables."""
