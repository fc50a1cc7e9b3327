"""DataFrame operators: key validation, deduplication, rollups and scores."""
