"""Spark jobs that turn logs of a four-player partnership card game into tables, ratings and reports."""

__version__ = "0.1.0"
