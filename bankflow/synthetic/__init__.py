"""Synthetic banking data at any scale for test environments. The same seed produces the same rows on any cluster."""
