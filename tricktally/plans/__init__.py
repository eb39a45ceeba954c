"""Batch jobs that read, transform, validate and write data, given input and output paths."""
