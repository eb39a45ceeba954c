"""Test helpers: synthetic data, brute-force reference implementations and assertions."""
