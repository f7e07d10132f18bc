"""Fetch the indicator, weather and displacement feeds and load their responses."""
