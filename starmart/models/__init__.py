"""Models that estimate values missing from the feeds, trained with MLlib and plain aggregations."""
