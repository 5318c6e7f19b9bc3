"""Readers and writers: operational tables, CSV feeds, workbooks, extracts and versioned tables."""
