"""Watchlist screening for customers and merchants. There is no shared id, so records are matched by name."""
