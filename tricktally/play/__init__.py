"""Turn-level gameplay analyses. Duplicate rows are ignored."""
