"""Readers and writers for landed CSV files, Parquet extracts, warehouse tables and scratch space."""
