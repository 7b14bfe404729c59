"""High-level jobs: analytics marts, table maintenance and end-to-end pipelines from the landing zone."""
