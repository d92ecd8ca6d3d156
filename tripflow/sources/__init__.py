"""Readers of the loader's tables, landed-file checks and trip CSV files."""
