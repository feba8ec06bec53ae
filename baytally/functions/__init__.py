"""Column expressions for parsing provider text, money arithmetic, UTC date handling and report measures."""
