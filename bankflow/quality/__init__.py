"""Data quality checks on loaded data: column profiles, key integrity, business rules, freshness and redeliveries."""
