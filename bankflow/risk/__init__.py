"""Risk levels for transactions, and the reports, signals and estimates built on them."""
