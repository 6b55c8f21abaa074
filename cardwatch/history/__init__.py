"""Versioned (SCD type 2) histories of clients, accounts, cards, terminals and the blacklist."""
