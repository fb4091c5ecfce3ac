"""Readers for topic records, change feeds, text lines, CSV files and databases."""
