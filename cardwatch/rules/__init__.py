"""Fraud detection rules and the fraud report."""
