"""Ledger tables, parameters and feed cursors."""
