"""DataFrame operators that keep partitions balanced when the key distribution is skewed."""
