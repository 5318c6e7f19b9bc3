"""Column expressions shared by the extracts, loads and job reports."""
