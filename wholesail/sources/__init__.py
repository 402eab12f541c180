"""Reading raw feeds and curated tables, landing files, and writing tables."""
