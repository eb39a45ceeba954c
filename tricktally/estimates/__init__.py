"""Sketches, sampling, standard errors and similarity search."""
