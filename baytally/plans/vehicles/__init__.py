"""Vehicle analytics based on number plates."""
