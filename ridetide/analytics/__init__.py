"""Reports over the full history. Each report transforms raw tables into a single DataFrame."""
