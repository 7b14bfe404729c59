"""A PySpark data warehouse for a retail bank, covering CSV ingestion through to scoring and governance."""
