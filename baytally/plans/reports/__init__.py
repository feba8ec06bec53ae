"""Business reports and the queries derived from them."""
