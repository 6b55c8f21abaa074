"""Fraud analytics and warehouse data quality reports."""
