"""Incremental cleaning and reporting as ledger rows arrive."""
