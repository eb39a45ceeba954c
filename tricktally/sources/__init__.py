"""Readers and writers for declared tables, log directories, legacy datasets, CSV and mutable tables."""
