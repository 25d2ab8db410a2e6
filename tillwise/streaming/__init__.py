"""Structured Streaming jobs that keep sales tables up to date as data arrives."""
