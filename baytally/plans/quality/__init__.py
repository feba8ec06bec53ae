"""Data quality queries for the feeds, the site map and the cleansed payments."""
