"""Readers for raw exports and storage for tables, reports and intermediate results."""
