"""Readers for the bank's inputs: Parquet tables, the drop folder and source databases."""
