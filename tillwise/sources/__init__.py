"""Readers for the sales tables, uploads and feeds, and the CSV exports."""
