"""Text corpus preprocessing for language model training. Nothing else in cardwatch depends on this package."""
