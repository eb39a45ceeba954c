"""Tests for the tricktally library."""
