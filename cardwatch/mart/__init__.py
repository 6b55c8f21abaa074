"""Denormalized data mart of operations enriched with terminal, card, account and client attributes."""
