"""Loading transaction extracts into the fact table."""
