"""Validation and maintenance of the parsed round archive."""
