"""Machine learning models for scoring operations and clustering cards."""
