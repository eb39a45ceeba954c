"""Game-level results derived from round scores."""
