"""Customer data cleansing, upserts, version history and entity resolution."""
