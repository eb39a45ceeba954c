"""Elo ratings and other measures of playing strength."""
