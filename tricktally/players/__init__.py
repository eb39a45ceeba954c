"""Statistics for individual players, pairs and groups."""
